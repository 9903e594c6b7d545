"""Jobs: each reads the tables under a ledger root and returns one view as a DataFrame.

A job takes ``(spark, root)`` and keyword parameters with the defaults of
``ledgerlens.config`` (the December 2024 reporting period). Jobs that write take their
output paths as arguments; without them they write under a fresh folder in the
cluster's shared ``spark.checkpoint.dir``.
"""
