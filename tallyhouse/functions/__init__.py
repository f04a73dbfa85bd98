"""Column expressions. None of them leaves the JVM."""
