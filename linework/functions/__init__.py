"""Column expressions shared by the parsers and operators.

Everything here builds Spark ``Column`` objects from built-in functions, so the
work stays inside the JVM and whole-stage code generation.
"""
