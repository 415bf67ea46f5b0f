"""Column expressions: delay arithmetic, clocks and time, great-circle geometry.

Everything here builds native Spark Columns, so it runs inside whole-stage
code generation with no Python in the hot path.
"""
