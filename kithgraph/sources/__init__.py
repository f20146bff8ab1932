"""I/O for input tables, text files, maintained tables and scratch storage."""
