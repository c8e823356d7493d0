"""Readers: warehouse tables, event shards, CSV/XLSX exports, JSON snapshots."""
