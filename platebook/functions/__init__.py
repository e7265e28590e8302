"""Column expressions shared by every analysis; all are Spark built-ins."""
