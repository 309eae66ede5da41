"""Parsing of JSON transaction records into typed columns.

A transaction value is a JSON object with ``name``, ``amount`` and ``time``. The
JSON is parsed once into a VARIANT (a repeated field keeps its last occurrence,
see ``logfold.session.configure``) and the fields are read from it with typed
extraction, so the whole parse stays inside the JVM.

``amount`` is read leniently: an integer as is; any other number truncated
toward zero; a string of optional sign and digits as that integer; true 1,
false 0; anything else (null, other text, array, object) 0. ``time`` must be a
JSON string ``YYYY-MM-DDTHH:MM:SS[.f{1,9}]Z`` naming a real instant; it is
truncated to milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The instant format a transaction time must have.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"
# Other notations of an instant: a space for the T, and an offset of at most 18 hours.
ZONED_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
    r"(Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))\z"
)
# The last millisecond of the year 9999 since 1970.
LAST_MILLIS = 253_402_300_799_999
# The text form of an integer amount.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# Reasons a non-null transaction record is rejected, in the order they apply.
BAD_JSON = "bad_json"
NO_AMOUNT = "no_amount"
BAD_TIME = "bad_time"

# Reasons a transaction record is dropped before parsing.
NULL_KEY = "null_key"
NULL_VALUE = "null_value"


def parse_variant(value: Column) -> Column:
    """``value`` as a VARIANT, or null if it is not one complete JSON value.

    The parser stops after the first value and ignores what follows. So the text is parsed
    as the first element of an array that ends with the text's own hash: with anything
    after the value, the hash is not the second element.
    """
    mark = F.xxhash64(value)
    pair = F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), mark, F.lit("]")))
    # The one-element array holds the parsed pair, which is used twice.
    return F.transform(
        F.array(pair),
        lambda p: F.when(F.try_variant_get(p, "$[1]", "bigint") == mark, F.variant_get(p, "$[0]", "variant")),
    )[0]


def is_object(value: Column, parsed: Column) -> Column:
    """True when ``value`` parsed and is a JSON object (not an array or scalar)."""
    return parsed.isNotNull() & value.rlike(r"^[ \t\n\r]*\{")


def field(parsed: Column, name: str) -> Column:
    """A top-level field as VARIANT; SQL null when the field is missing."""
    return F.variant_get(parsed, f"$.{name}", "variant")


def variant_type(v: Column) -> Column:
    """Type name of a VARIANT value (STRING, BIGINT, DECIMAL(p,s), DOUBLE, ...)."""
    return F.schema_of_variant(v)


def with_fields(records: DataFrame) -> DataFrame:
    """``records`` with their JSON ``value`` parsed and its fields read, each once per record.

    Adds ``_p``, the parsed value, and for ``amount``, ``time`` and ``name`` the field as a VARIANT, its type
    and its text (``_amount``, ``_amount_type``, ``_amount_text`` and so on). Each step's columns are used
    several times in the next, so the optimizer leaves the steps apart.
    """
    fields = ("amount", "time", "name")
    parsed = records.withColumn("_p", parse_variant(F.col("value")))
    found = parsed.withColumns({f"_{name}": field(F.col("_p"), name) for name in fields})
    types = {f"_{name}_type": variant_type(F.col(f"_{name}")) for name in fields}
    return found.withColumns(types | {f"_{name}_text": F.try_variant_get(f"_{name}", "$", "string") for name in fields})


def lenient_amount(amount: Column, kind: Column, text: Column) -> Column:
    """The amount as a 64-bit integer by the lenient rules of the module docstring."""
    read = (
        F.when(kind == "STRING", F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint")))
        .when(kind.isin("VOID") | kind.startswith("ARRAY") | kind.startswith("OBJECT"), F.lit(0))
        .otherwise(F.try_variant_get(amount, "$", "bigint"))
    )
    # Values beyond 64 bits cannot be represented and count as 0.
    return F.coalesce(read.cast("bigint"), F.lit(0))


def strict_instant(kind: Column, text: Column) -> Column:
    """The time field as a timestamp truncated to milliseconds, or null when invalid."""
    ts = F.when((kind == "STRING") & text.rlike(TIME_PATTERN), text.try_cast("timestamp"))
    return F.timestamp_millis(F.unix_millis(ts))


def lenient_instant(kind: Column, text: Column) -> Column:
    """The time field as a timestamp, also with an offset or as milliseconds since 1970; null for anything else."""
    millis = F.when(kind == "BIGINT", text.try_cast("bigint"))
    read = F.unix_millis(F.when((kind == "STRING") & text.rlike(ZONED_PATTERN), text.try_cast("timestamp")))
    return F.timestamp_millis(F.coalesce(read, F.when(millis.between(0, LAST_MILLIS), millis)))


def string_field(kind: Column, text: Column) -> Column:
    """A field's text when it is a JSON string, else null."""
    return F.when(kind == "STRING", text)


def reject_reason(value: Column, parsed: Column, amount_field: Column, event_time: Column) -> Column:
    """Why a non-null record cannot be applied, or null when it is valid.

    ``amount_field`` is the amount as VARIANT (SQL null only when the field is missing).
    """
    return (
        F.when(~is_object(value, parsed), F.lit(BAD_JSON))
        .when(amount_field.isNull(), F.lit(NO_AMOUNT))
        .when(event_time.isNull(), F.lit(BAD_TIME))
    )
