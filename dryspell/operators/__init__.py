"""DataFrame transformations.

By convention, a ``raw`` parameter takes the long-format source table, and a ``readings``
parameter takes the cleaned table produced by ``cleaning.clean``.
"""
