"""Column expressions for text, dates, money and CSV, using only built-in Spark functions."""
