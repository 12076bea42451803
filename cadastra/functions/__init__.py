"""Column-level helpers: every function returns a Spark Column expression."""
