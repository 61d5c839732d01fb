"""Column expressions for money, text and dates. All of them run inside the JVM."""
