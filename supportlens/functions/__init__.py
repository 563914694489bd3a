"""Column functions: built-in Spark expressions, plus a few Arrow-batched helpers."""
