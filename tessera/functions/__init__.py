"""Column expressions built from Spark built-ins: log envelope and location parsing, strict numbers."""
