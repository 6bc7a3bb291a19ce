"""Column expressions for monetary arithmetic, code normalization, and JSON and CSV parsing."""
