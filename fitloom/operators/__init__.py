"""Table-agnostic DataFrame operators that take column names and settings as arguments."""
