"""Column builders: native Spark expressions, no per-row Python."""
