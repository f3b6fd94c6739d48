"""Schema definitions, readers, writers and persisted state."""
