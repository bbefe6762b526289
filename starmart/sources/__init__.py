"""Storage I/O for raw extracts, stored tables and scratch space."""
