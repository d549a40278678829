"""Column expressions shared by the analyses (all built-in Spark functions, no Python UDFs)."""
