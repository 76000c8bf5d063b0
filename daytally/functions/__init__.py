"""Column expressions for money, timestamps and text, using only built-in Spark functions."""
