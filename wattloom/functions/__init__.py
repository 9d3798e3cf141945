"""Column expressions and helpers that use only built-in Spark functions, with no Python UDFs."""
