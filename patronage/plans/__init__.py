"""Read-only queries. Each takes a session, a source and optional settings, and returns a DataFrame.

A source is the path to a data directory or directly to the invoice lines; see ``sources.readers``.
"""
