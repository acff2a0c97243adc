"""Column-level building blocks: codecs, time arithmetic and line parsers.

Every function here returns a ``pyspark.sql.Column`` built from Spark's
built-in expressions, so it stays inside whole-stage code generation.
"""
