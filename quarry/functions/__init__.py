"""Column expressions: everything here runs inside the JVM as generated code."""
