"""Table locations, readers, writers and schema validation."""
