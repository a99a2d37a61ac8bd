"""Resale market queries over a stored star schema.

Each fact row is one sale. A sale is excluded only if it has no match in a dimension that the query
requires. A null town, type or year forms its own group unless a function documents otherwise.
"""
