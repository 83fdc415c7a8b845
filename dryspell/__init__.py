"""Validation, severity indices and clustering of weekly drought readings on Apache Spark.

Package layers, from lowest to highest:

- ``functions``: column expressions.
- ``sources``: input readers and output writers.
- ``operators``: DataFrame transformations.
- ``plans`` and ``streaming``: end-to-end jobs that read an input directory and produce a result.
"""
