"""Column-expression helpers that stay inside the JVM (no Python UDFs)."""
