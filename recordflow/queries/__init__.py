"""Built-in queries. Each takes a SparkSession and the directory of the six source tables."""
