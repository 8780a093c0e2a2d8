"""Column expressions: per-row logic that runs inside the JVM."""
