"""Column expressions. All of them run in the JVM and tolerate nulls and malformed strings."""
