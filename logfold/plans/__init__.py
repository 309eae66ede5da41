"""The jobs, one module per domain: words, colors, balances, profiles, enrichment, quality.

Every query function takes ``(spark, data_dir)`` -- a session and the folder that
holds the logs as ``<name>.parquet`` -- and returns a DataFrame without running
it (some first read the log's position range to size their scans). The
``publish_*`` functions are batch jobs that write their outputs to a folder.
"""
