"""DataFrame transformations, from cleaning invoice lines to building report tables.

Arguments named ``stored`` are scanned more than once. To avoid recomputation, pass a persisted
table, the result of ``runtime.materialise``, or a cheap projection of either.
"""
