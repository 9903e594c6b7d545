"""ledgerlens: spending analytics for multi-account expense ledgers on Apache Spark.

Every view of the expense dashboard (period figures, weekly budget burn, category and
calendar breakdowns, running and moving trends, z-score anomalies with drill-downs and
rule-based insights) is a plain ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst plans, prunes and pushes down the whole chain.

Layout:

- ``ledgerlens.functions``: column expressions (dates, money, statistics, text).
- ``ledgerlens.operators``: the analytic operators, keyed by ``account_id``.
- ``ledgerlens.sources``: reading and writing ledger tables, exports and backups.
- ``ledgerlens.plans``: jobs that read tables under a root path and run one view.
- ``ledgerlens.streaming``: incremental ingestion and refresh jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package travel with the tasks that run them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
