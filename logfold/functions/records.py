"""Encodings of output-log records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_be_bytes(n: Column) -> Column:
    """A 64-bit integer as exactly 8 big-endian two's-complement bytes."""
    return F.unhex(F.lpad(F.hex(n.cast("bigint")), 16, "0"))


def instant_text(ts: Column) -> Column:
    """ISO-8601 UTC text of a millisecond instant: seconds only when the millis are zero."""
    with_millis = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    return F.when(F.unix_millis(ts) % 1000 == 0, F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")).otherwise(
        with_millis
    )


def balance_json(transaction_count: Column, balance: Column, last_updated: Column) -> Column:
    """Compact JSON of a balance: ``{"transactionCount":N,"balance":B,"lastUpdated":"T"}``."""
    return F.to_json(
        F.struct(
            transaction_count.alias("transactionCount"),
            balance.alias("balance"),
            instant_text(last_updated).alias("lastUpdated"),
        )
    )


def enriched_text(purchase: Column, profile: Column, matched: Column) -> Column:
    """``Purchase=<p>,UserInfo=[<u>]`` for a match, ``Purchase=<p>,UserInfo=null`` otherwise."""
    return F.when(
        matched, F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo=["), profile, F.lit("]"))
    ).otherwise(F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo=null")))
