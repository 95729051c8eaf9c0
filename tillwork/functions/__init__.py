"""Column expressions for money, text, timestamps and literals. All of them run inside the JVM."""
