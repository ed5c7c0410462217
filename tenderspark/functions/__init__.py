"""Column expressions that parse values from dirty text using only Spark built-in functions."""
