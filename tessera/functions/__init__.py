"""Column expressions built from Spark's JVM functions (no Python per row)."""
