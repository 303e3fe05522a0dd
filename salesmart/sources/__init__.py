"""Table readers and writers, and the parser for raw CSV export lines."""
