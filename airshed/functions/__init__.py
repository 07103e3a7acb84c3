"""Column expressions: pure, JVM-side and independent of the session time zone."""
