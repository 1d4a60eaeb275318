"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that modify tables run on temporary copies and return the data read back from them. Each
query's ``*_SQL`` constant is the equivalent DuckDB SQL over views of the input tables, and the
tests compare the two results.
"""
