"""Column expressions for URLs, JSON, timestamps and text. All of them run in the JVM."""
