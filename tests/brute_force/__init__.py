"""Slow, pure-Python reference implementations for checking Spark queries that SQL cannot express.

They use the standard library's JSON, CSV and HTML parsers and share no logic with ``lokerlens``.
Each function is named after a query, takes the folder of input tables and returns a list of rows.
"""
