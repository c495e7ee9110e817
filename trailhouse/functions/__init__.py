"""Column expressions built from Spark functions that never raise on invalid input values."""
