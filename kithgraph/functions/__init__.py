"""Column expressions for ids, dates and hashes. All of them run inside the JVM."""
