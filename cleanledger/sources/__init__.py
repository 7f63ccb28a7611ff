"""Table schemas, readers, writers and published views."""
