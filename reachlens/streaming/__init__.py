"""Incremental and streaming forms of the reports, with restartable state."""
