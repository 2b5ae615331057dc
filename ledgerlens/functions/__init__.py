"""Column builders: every function returns a Spark ``Column`` expression."""
