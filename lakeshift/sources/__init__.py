"""Reading and writing lake data, the table catalog, and synthetic generators."""
