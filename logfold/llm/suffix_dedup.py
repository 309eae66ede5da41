"""Removing passages that an earlier document already has, byte for byte.

A passage of ``WINDOW`` bytes goes if it also starts in a document with a smaller id. To
find these without sorting every suffix, texts are parsed into phrases at rolling-hash
triggers: the least hash of the short strings in a window marks its trigger, so every
window has one, and equal windows have it at the same place. The windows that share a
trigger form a phrase.

Each distinct phrase is looked up once in a dictionary spread over the cluster. Documents
that hold a phrase of an earlier document lose it whole. Only where a trigger occurs in
different phrases do their suffixes have to be told apart; these are the ends of repeated
passages, and there the same dictionary is asked for single windows. Suffixes are ordered
by 64-bit hashes of their first ``WINDOW`` bytes, which is as deep as the order is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from logfold.llm.tables import documents, stored
from logfold.llm.tokens import byte_blocks, mixed, word_hashes

WINDOW = 50
TRIGGER = 24
BUCKET_BYTES = 16 << 20
HELD_PHRASES = 2_000_000


def _trigger_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``TRIGGER`` bytes from each place on."""
    eight = np.ndarray(len(data) - 7, "<u8", data.tobytes(), strides=(1,)).copy()
    hashes = eight[: len(data) - TRIGGER + 1] * np.uint64(0x9E3779B97F4A7C15)
    for at, factor in ((8, 0xC2B2AE3D27D4EB4F), (16, 0x165667B19E3779F9)):
        hashes ^= hashes >> np.uint64(29)
        hashes += eight[at : at + len(hashes)] * np.uint64(factor)
    return mixed(hashes)


def phrases(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, first window, windows, trigger hash, phrase hash) of every phrase of a run of texts."""
    if len(data) < WINDOW:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes = _trigger_hashes(data)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    wide, width = WINDOW - TRIGGER + 1, 1
    while 2 * width <= wide:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wide:
        least = np.minimum(least[: len(data) - WINDOW + 1], least[wide - width :])
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(least)]
    whole = np.flatnonzero(ends - np.arange(len(least)) >= WINDOW)
    trigger = (least[whole] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero((np.diff(trigger, prepend=-1) != 0) | (np.diff(whole, prepend=-2) != 1))
    first, count = whole[new], np.diff(np.append(new, len(whole)))
    text = np.searchsorted(offsets, first, "right") - 1
    return text, first, count, hashes[trigger[new]], word_hashes(data, first, first + count - 1 + WINDOW)


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All places of ranges that start at ``first`` and have ``count`` places."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


_ASKED = "bucket bigint, known boolean, docs binary, triggers binary, phrases binary"
_ANSWERS = "part bigint, docs binary, phrases binary, open binary"
_TOLD = "doc_id bigint, removed binary, open binary"


def _questions(doc: np.ndarray, trigger: np.ndarray, phrase: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Packed questions for the dictionary: each distinct phrase once, for the smallest document that has it.

    The other documents are known to lose the phrase, and are passed on as such.
    """
    order = np.lexsort((doc, phrase))
    doc, trigger, phrase = doc[order], trigger[order], phrase[order]
    new = np.flatnonzero(np.diff(phrase, prepend=~phrase[:1]))
    smallest = np.repeat(doc[new], np.diff(np.append(new, len(phrase))))
    rows = []
    for known, chosen in ((False, new), (True, np.flatnonzero(doc > smallest))):
        bucket = ((doc[chosen] if known else trigger[chosen] >> np.uint64(32)) % buckets).astype(np.int64)
        chosen = chosen[np.lexsort((doc[chosen], bucket))]
        cuts = np.searchsorted(np.sort(bucket), np.arange(buckets + 1))
        for b in np.flatnonzero(np.diff(cuts)):
            part = chosen[cuts[b] : cuts[b + 1]]
            triggers = b"" if known else trigger[part].astype(np.uint32).tobytes()
            rows.append((int(b), known, doc[part].tobytes(), triggers, phrase[part].tobytes()))
    kinds = (pa.int64(), pa.bool_(), pa.binary(), pa.binary(), pa.binary())
    names = ["bucket", "known", "docs", "triggers", "phrases"]
    for at in range(0, len(rows), 256):
        columns = [pa.array(c, kind) for c, kind in zip(zip(*rows[at : at + 256]), kinds)]
        yield pa.RecordBatch.from_arrays(columns, names=names)


def _held(parts: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], buckets: int) -> Iterator[pa.RecordBatch]:
    """Questions from (doc, trigger, phrase) arrays, as many at a time as memory is sure to hold."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= HELD_PHRASES:
            yield from _questions(*map(np.concatenate, zip(*held)), buckets)
            held, size = [], 0
    if size:
        yield from _questions(*map(np.concatenate, zip(*held)), buckets)


def _answers(asked: pa.Table, buckets: int) -> pa.Table:
    """What documents lose or have to look into more closely, from one bucket of the dictionary.

    Answers are packed by parts of the documents, so that their number of rows does not
    grow with documents times buckets.
    """

    def joined(column: str, kind: type, known: bool) -> np.ndarray:
        rows = asked.filter(pa.array([k == known for k in asked["known"].to_pylist()]))
        return np.frombuffer(b"".join(rows[column].to_pylist()), kind)

    doc, trigger, phrase = (joined(c, k, False) for c, k in (("docs", np.int64), ("triggers", np.uint32), ("phrases", np.uint64)))
    order = np.lexsort((doc, phrase, trigger))
    doc, trigger, phrase = doc[order], trigger[order], phrase[order]
    new_trigger = np.diff(trigger.astype(np.int64), prepend=-1) != 0
    new = np.flatnonzero(new_trigger | (np.diff(phrase, prepend=0) != 0))
    smallest = np.repeat(doc[new], np.diff(np.append(new, len(doc))))
    lost = np.flatnonzero(doc > smallest)
    of = np.cumsum(new_trigger[new]) - 1
    starts = np.flatnonzero(new_trigger[new])
    several = np.zeros(0, bool)
    if len(new):
        several = np.minimum.reduceat(doc[new], starts) < np.maximum.reduceat(doc[new], starts)
    open_ = new[several[of]] if len(new) else new
    docs = np.concatenate([doc[lost], joined("docs", np.int64, True), doc[open_]])
    keys = np.concatenate([phrase[lost], joined("phrases", np.uint64, True), phrase[open_]])
    kind = np.zeros(len(docs), bool)
    kind[len(docs) - len(open_) :] = True
    part = docs % buckets
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(buckets + 1))
    parts = np.flatnonzero(np.diff(cuts))
    chosen = [order[cuts[p] : cuts[p + 1]] for p in parts]
    packed = [pa.array([column[c].tobytes() for c in chosen], pa.binary()) for column in (docs, keys, kind)]
    return pa.table([pa.array(parts, pa.int64()), *packed], names=["part", "docs", "phrases", "open"])


def _per_document(answers: pa.Table) -> pa.Table:
    """The answers to one part of the documents, as packed phrase hashes of each document."""
    docs, keys, kind = (
        np.frombuffer(b"".join(answers[column].to_pylist()), dtype)
        for column, dtype in (("docs", np.int64), ("phrases", np.uint64), ("open", np.bool_))
    )
    order = np.lexsort((kind, docs))
    docs, keys, kind = docs[order], keys[order], kind[order]
    cuts = np.flatnonzero(np.diff(docs, prepend=docs[:1] - 1))
    ends = np.append(cuts[1:], len(docs))
    opened = np.concatenate([[0], np.cumsum(kind)])
    split = ends - opened[ends] + opened[cuts]
    return pa.table(
        {
            "doc_id": pa.array(docs[cuts], pa.int64()),
            "removed": pa.array([keys[a:s].tobytes() for a, s in zip(cuts, split)], pa.binary()),
            "open": pa.array([keys[s:e].tobytes() for s, e in zip(split, ends)], pa.binary()),
        }
    )


def _told(asked: DataFrame, buckets: int) -> DataFrame:
    """Answers gathered per document."""
    answers = asked.groupBy("bucket").applyInArrow(lambda table: _answers(table, buckets), _ANSWERS)
    return answers.groupBy("part").applyInArrow(_per_document, _TOLD)


def _marked(text: np.ndarray, keys: np.ndarray, lists: pa.Array, row: int) -> np.ndarray:
    """Which of ``keys`` stand in the packed list of their text; ``row`` is the first text's row in ``lists``."""
    texts = int(text[-1]) + 1 if len(text) else 0
    packed = [x or b"" for x in lists.slice(row, texts).to_pylist()]
    of = np.repeat(np.arange(len(packed)), [len(x) // 8 for x in packed]).astype(np.uint64)
    listed = np.frombuffer(b"".join(packed), np.uint64)
    salt = np.uint64(0x9E3779B97F4A7C15)
    return np.isin(mixed(keys + text.astype(np.uint64) * salt), mixed(listed + of * salt))


def _open_windows(
    data: np.ndarray, offsets: np.ndarray, batch: pa.RecordBatch, row: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, place, hash) of the single windows to look into, and the places of windows already lost."""
    text, first, count, _, phrase = phrases(data, offsets)
    lost = _marked(text, phrase, batch["removed"], row)
    look = _marked(text, phrase, batch["open"], row) & ~lost
    places = _ranges(first[look], count[look])
    hashes = word_hashes(data, places, places + WINDOW) if len(places) else np.zeros(0, np.uint64)
    return np.repeat(text[look], count[look]), places, hashes, _ranges(first[lost], count[lost])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``) for each row of ``docs`` (``doc_id``, ``text``).

    ``kept`` is the text's UTF-8 bytes without those covered by a ``WINDOW``-byte string
    that also starts in a document with a smaller ``doc_id``, an integer; ``n_spans``
    counts the gaps. Null texts count as empty. Documents without an id neither lose
    bytes nor make others lose any. Rows with the same id count as one document.
    """
    docs = docs.select("doc_id", "text")
    if docs.schema["doc_id"].dataType != LongType():
        docs = docs.withColumn("doc_id", F.col("doc_id").cast("bigint"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(8, math.ceil(size / BUCKET_BYTES))

    def ask_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for batch in batches:
                ids = batch.column(0).to_numpy()
                for row, data, offsets in byte_blocks(batch.column(1)):
                    text, _, _, trigger, phrase = phrases(data, offsets)
                    yield ids[row + text], trigger, phrase

        yield from _held(found(), buckets)

    def ask_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for batch in batches:
                ids = batch["doc_id"].to_numpy()
                for row, data, offsets in byte_blocks(batch["text"]):
                    text, _, hashes, _ = _open_windows(data, offsets, batch, row)
                    yield ids[row + text], hashes, hashes

        yield from _held(found(), buckets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, data, offsets in byte_blocks(batch["text"]):
                text, places, hashes, lost = _open_windows(data, offsets, batch, row)
                lost = np.concatenate([lost, places[_marked(text, hashes, batch["windows"], row)]])
                steps = np.bincount(lost, minlength=len(data) + 1) - np.bincount(lost + WINDOW, minlength=len(data) + 1)
                gone = np.cumsum(steps)[:-1] > 0
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                starts = offsets[:-1][offsets[:-1] < len(data)]
                opens[starts] = gone[starts]
                for a, b in zip(offsets[:-1], offsets[1:]):
                    rows.append((b - a, gone[a:b].sum(), opens[a:b].sum(), data[a:b][~gone[a:b]].tobytes()))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            if rows:
                names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=names)

    # Texts are moved to their ids once: both uses of ``marked`` read the same exchange.
    named = docs.where("doc_id is not null")
    marks = stored(_told(named.mapInArrow(ask_phrases, _ASKED), buckets), "repeats")
    marked = named.join(marks, "doc_id", "left")
    windows = _told(marked.mapInArrow(ask_windows, _ASKED), buckets).select("doc_id", F.col("removed").alias("windows"))
    nothing = [F.lit(None).cast("binary").alias(name) for name in ("removed", "open", "windows")]
    told = marked.join(windows, "doc_id", "left").unionByName(docs.where("doc_id is null").select("*", *nothing))
    return told.mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier documents, and a digest of what is left."""
    left = remove_repeats(documents(spark, data_dir, "doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
