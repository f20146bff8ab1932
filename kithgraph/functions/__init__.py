"""Column expressions for ids, dates and free text. All of them run inside the JVM."""
