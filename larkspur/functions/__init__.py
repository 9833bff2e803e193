"""Column expressions: each function takes and returns a ``pyspark.sql.Column``."""
