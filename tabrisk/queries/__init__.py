"""Predefined queries over a data directory containing the lender's tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
output use a new directory in the shared workspace. Where a query can be expressed in plain SQL, the
``sql`` directory holds a reference implementation, and the tests compare their results.
"""
