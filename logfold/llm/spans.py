"""Spans found in texts: how Python tasks return them and how they are written out.

A span is (start, rank, end, kind) in code points with the end exclusive; ``rank`` orders
the kinds of spans that start together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
SPANS_DDL = "array<struct<start:int,rank:int,end:int,kind:string>>"


def written(spans: Column) -> Column:
    """``kind:start:end`` of all spans in order, joined by commas."""
    return F.array_join(
        F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def masked(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with each span replaced by its label; of overlapping spans the first counts."""
    parts, at = [], 0
    for start, end, label in sorted(spans):
        if start >= at:
            parts += [text[at:start], label]
            at = end
    return "".join([*parts, text[at:]])


def mapped_text(column: str, edit: Callable[[str], str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that edits one text column and leaves the others; null stays null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(column)
            texts = [None if t is None else edit(t) for t in batch.column(at).to_pylist()]
            columns = [pa.array(texts, c.type) if i == at else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return run
