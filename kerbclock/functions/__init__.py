"""Column expressions: wall-clock time, exact arithmetic, strict JSON, loads and positions.

A ``str`` argument is a column name or a SQL expression. Long formulas are written as one SQL
expression, because every ``Column`` operator is a round trip to the JVM, and streaming queries
rebuild their plans for each micro-batch.
"""
