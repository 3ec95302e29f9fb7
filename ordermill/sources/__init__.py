"""I/O for CSV files, named tables and scratch storage."""
