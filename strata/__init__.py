"""strata: a layered (bronze, silver, gold) retail warehouse built on Spark DataFrames.

Raw CRM and ERP extracts are loaded into typed bronze tables, cleansed into silver
tables, and published as a gold star schema of customers, products and sales.
Data-quality checks run across the layers.  Every step is a DataFrame operator made
of Spark built-in expressions, so Catalyst can push filters and prune columns, and
whole-stage code generation keeps the hot paths on the JVM.
"""

__version__ = "0.1.0"
