"""Reading and writing ledger tables.

A ledger root is a folder holding one dataset per table, either ``<name>.parquet``
(a file or folder) or a folder ``<name>``. Appended expense data is partitioned by
``load_id`` (one folder per ingest run or stream batch) and ``expense_month``, the first
day of the expense's month, so range reads skip whole months.
"""
