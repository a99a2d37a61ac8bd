"""Column expressions using only Spark built-ins. Invalid input yields null instead of an error."""
