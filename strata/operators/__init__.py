"""DataFrame operators: row filters, windows, keys, joins, aggregations and checks.

Operators take column names and mappings as arguments and know nothing of the
CRM and ERP tables; the plans in `strata.plans` bind them to those tables.
"""
