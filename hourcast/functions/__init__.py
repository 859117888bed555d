"""Column expressions. They take column names or SQL expressions, and all run in the JVM."""
