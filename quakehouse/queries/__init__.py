"""Query entry points: each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write layers use their own lake in the shared scratch space. A constant named after a query with an
``_SQL`` suffix holds its reference implementation in DuckDB SQL, and the tests compare the two results.
"""
