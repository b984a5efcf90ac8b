"""Column expressions for text, titles, ratings and timestamps. All of them run in the JVM."""
