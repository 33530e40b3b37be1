"""Brute-force Python reference implementations of the jobs that cannot be expressed in SQL.

Each takes a source directory and returns the expected rows for the Spark job of the same name.
"""
