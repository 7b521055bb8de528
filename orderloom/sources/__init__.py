"""Schema definitions, readers and storage for the tables that jobs publish."""
