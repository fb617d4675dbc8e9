"""Built-in queries over a directory of standard tables. Each takes a SparkSession and the directory path."""
