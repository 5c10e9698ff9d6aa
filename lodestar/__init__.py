"""lodestar: a dimensional sales warehouse built as Spark DataFrame jobs."""
