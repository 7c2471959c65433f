"""Reports built on the cleaned tables.

Each report has a DataFrame transformation, which accepts either warehouse tables or freshly cleaned
tables, and a `(spark, source)` query, which first cleans the raw tables in the source directory.
"""
