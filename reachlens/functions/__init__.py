"""Column expressions: event parameters, text cleaning, dates, tiers, formats.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it runs inside the JVM and whole-stage code generation.
"""
