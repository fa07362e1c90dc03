"""Column expressions built entirely from Spark's built-in functions.

The larger expressions take a column name and are written in SQL, which needs one JVM call instead
of a dozen per operator. This matters because streaming jobs rebuild them for every micro-batch.
"""
