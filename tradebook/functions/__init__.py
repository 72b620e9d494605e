"""Column rules shared by the operators; each returns a Spark Column built from built-ins."""
