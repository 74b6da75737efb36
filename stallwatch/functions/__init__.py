"""Column-expression helpers. All of them stay inside the JVM (no Python UDF)."""
