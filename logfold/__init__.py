"""logfold: keyed event logs and changelog tables on Apache Spark.

The library turns raw message logs (``seq``, ``produced_at``, ``key``, ``value``)
into the tables and update streams that keyed stream processors maintain:
word counts, group counts that retract when a row changes, running account
balances over JSON transactions, latest-value lookup tables with deletes, and
point-in-time enrichment joins. Every job is a Spark DataFrame plan; the
order-dependent ones are written so that one hot key never lands in one task.
"""

from logfold.session import configure, storage_root

__all__ = ["configure", "storage_root"]
