"""Models trained on the collections using Spark aggregations and joins."""
