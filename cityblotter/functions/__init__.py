"""Column expressions shared by the table jobs.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it runs inside whole-stage code generation with no Python worker.
"""
