"""DataFrame -> DataFrame building blocks. No operator triggers a Spark action."""
