"""Column expressions composed of Spark built-in functions. Input columns are passed by name."""
