"""Writers: JSON records and documents, versioned tables, quarantine tables."""
