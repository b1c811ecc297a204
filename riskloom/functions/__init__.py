"""Spark SQL expression builders.

These functions take and return SQL strings. For tables with hundreds of features, building a query plan from
strings is much faster than from ``Column`` objects, and the formulas stay readable.
"""
