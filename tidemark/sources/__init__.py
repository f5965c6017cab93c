"""Table schemas, readers, writers and catalog helpers."""
