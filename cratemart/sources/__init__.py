"""I/O for reading raw tables and writing mart tables."""
