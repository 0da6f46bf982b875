"""Column expressions. All but the decoding of HTML text are built-in functions, and so run in the JVM."""
