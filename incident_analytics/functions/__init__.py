"""Column expressions shared by the cleaning steps, reports and features.

Each helper returns a ``pyspark.sql.Column`` built from Spark's own
functions, so everything stays inside whole-stage code generation.
"""
