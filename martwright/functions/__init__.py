"""Column functions that Spark lacks or implements differently from standard SQL databases."""
