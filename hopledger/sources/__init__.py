"""Table schemas, readers and safe writers."""
