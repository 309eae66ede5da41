"""Sources and sinks: keyed logs read as batch or stream, and output logs."""

from logfold.sources.logs import (
    LINE_LOG,
    LOG_SCHEMA,
    PROFILE_LOG,
    PURCHASE_LOG,
    TXN_LOG,
    VOTE_LOG,
    log_path,
    midpoint_cut,
    read_log,
    read_named_log,
    seq_range,
    stream_log,
    write_log,
)

__all__ = [
    "LINE_LOG",
    "LOG_SCHEMA",
    "PROFILE_LOG",
    "PURCHASE_LOG",
    "TXN_LOG",
    "VOTE_LOG",
    "log_path",
    "midpoint_cut",
    "read_log",
    "read_named_log",
    "seq_range",
    "stream_log",
    "write_log",
]
