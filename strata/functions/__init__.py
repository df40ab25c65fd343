"""Column expressions: the cleansing rules and scalar helpers.

Every function here takes and returns pyspark Columns built from Spark built-ins,
so they stay inside whole-stage code generation and never shuffle.
"""
