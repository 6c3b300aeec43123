"""The analyses, each a transform from input DataFrames to a result DataFrame.

SQL constants beside a plan state, in DuckDB's dialect over the raw tables, what the
plan returns; the test suite runs both and compares.
"""
