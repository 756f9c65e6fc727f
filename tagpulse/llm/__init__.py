"""Operators for preparing language-model training text: scoring, extraction, sharding, scans and tokens.

Every operator takes a DataFrame and the names of its id and text columns,
reads only those columns, and returns columns of its own, so further columns of
the input never clash with it.  ``queries`` applies them to landed tables.
"""
