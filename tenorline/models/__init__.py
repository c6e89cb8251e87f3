"""Models trained on settlement prices. Spark aggregates the data; only the aggregates leave the executors."""
