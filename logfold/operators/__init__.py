"""Operators over keyed logs that Spark has no single built-in for.

- ``ordered``: running folds and previous/next values per key, parallel under hot keys.
- ``asof``: point-in-time lookup of a changelog table from an event stream.
- ``changelog``: latest value per key, live tables, compaction, version pairs.
- ``sketches``: distinct estimates, heavy hitters and quantiles from mergeable sketches.
- ``merge``: keyed tables stored as Parquet and updated by incremental merges.
"""
