"""Runnable jobs: each takes a SparkSession and the folder holding the bronze
tables (one `<table>.parquet` per table) and returns a DataFrame.

These are the entry points a scheduler or notebook calls; they bind the plans to
the bronze folder and use today's date as the as-of date unless given one.
"""
