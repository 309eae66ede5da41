"""Cross-entropy difference: how much more a text looks like a target than like the rest.

Two bigram models, one of a target collection and one of the background, share one
vocabulary and one smoothing, and the background's counts are scaled to the size of the
target's, so their losses can be compared word by word. A text whose loss under the
target model is lower than under the background model resembles the target. No text is
scored by what it taught: its own counts are taken out of both models first.

Every word counts as itself, however rare. The counts of words and bigrams form a table
that grows with the collection and is spread by ranges of n-gram hashes. Documents are
handled in parts of bounded size: a part sends each of its n-grams once, with its counts,
to the n-gram's range, and gets back the counts over the whole collection.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.tables import documents
from logfold.llm.tokens import byte_blocks, mixed, word_hashes, word_spans

EDGE = np.uint64(1)
PRIOR = 50.0
PART_BYTES = 1 << 24


def packed(counts: np.ndarray) -> bytes:
    """64-bit ``counts`` compressed, all their low bytes first: most counts are small."""
    return zlib.compress(counts.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


class Ngrams:
    """The distinct n-grams of some texts in order of their hashes, and where they stand.

    Hashes of words are odd, those of bigrams even. ``EDGE`` is the word before each text.
    A-Z count as a-z.
    """

    def __init__(self, texts: pa.Array):
        hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, data, offsets in byte_blocks(texts):
            data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
            starts, ends, words = word_spans(data, offsets)
            hashes.append(word_hashes(data, starts, ends) | np.uint64(1))
            sizes.append(np.diff(words))
        words, self.sizes = np.concatenate(hashes), np.concatenate(sizes)
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        ends = np.cumsum(self.sizes)[self.sizes > 0]
        before = np.concatenate([[EDGE], words[:-1]]) if len(words) else words
        before[np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]] = EDGE
        bigrams = (mixed(before) ^ words) & ~np.uint64(1)
        self.keys, places = np.unique(np.concatenate([[EDGE], words, bigrams]), return_inverse=True)
        self.edge, self.word, self.bigram = places[0], places[1 : len(words) + 1], places[len(words) + 1 :]
        self.before = np.concatenate([[self.edge], self.word[:-1]]) if len(words) else self.word
        self.before = np.where(before == EDGE, self.edge, self.before)
        self.last = ends - 1

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often each n-gram occurs, and how often as the last word, in the ``chosen`` texts."""
        inside = chosen[self.text]
        last = self.last[inside[self.last]]
        n = len(self.keys)
        times = np.bincount(self.word[inside], minlength=n) + np.bincount(self.bigram[inside], minlength=n)
        times[self.edge] += len(last)
        return np.stack([times, np.bincount(self.word[last], minlength=n)])

    def own(self, places: np.ndarray) -> np.ndarray:
        """For the n-gram at each word, how often the word's own text has it."""
        _, of, times = np.unique(self.text * len(self.keys) + places, return_inverse=True, return_counts=True)
        return times[of]

    def ranges(self, n: int) -> np.ndarray:
        """Where each of ``n`` equal ranges of hashes begins among the n-grams, and the end."""
        return np.searchsorted((self.keys >> np.uint64(32)) * np.uint64(n) >> np.uint64(32), np.arange(n + 1))


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table.column(name)
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def _shared(table: pa.Table) -> pa.Table:
    """For each part's n-grams of one range, their counts over all parts, and the range's totals."""
    keys = [np.cumsum(unpacked(k).view(np.uint64), dtype=np.uint64) for k in table.column("keys").to_pylist()]
    distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros((4, len(distinct)), np.int64)
    at = np.cumsum([0, *map(len, keys)])
    for a, b, counts in zip(at[:-1], at[1:], table.column("counts").to_pylist()):
        total[:, places[a:b]] += unpacked(counts).reshape(4, -1)
    words = (distinct & np.uint64(1) == 1) & (distinct != EDGE)
    totals = [int(words.sum()), int(total[0, words].sum()), int(total[2, words].sum())]
    answers = [packed(total[:, places[a:b]].ravel()) for a, b in zip(at[:-1], at[1:])]
    columns = [_column(table, "part"), _column(table, "range"), pa.array(answers, pa.binary())]
    columns += [pa.array([t] * len(keys), pa.int64()) for t in totals]
    return pa.table(columns, names=["part", "range", "counts", "distinct", "words", "target_words"])


def losses(
    ngrams: Ngrams, own: list[np.ndarray], counts: np.ndarray, words: int, distinct: int, size: float, member: np.ndarray
) -> np.ndarray:
    """Loss in bits of every word, from ``counts`` of a collection of ``words`` words scaled to ``size``.

    ``member`` tells which texts belong to the collection; their ``own`` counts of each
    word, bigram and word before are left out.
    """
    times, last = counts
    inside = member[ngrams.text]
    others = words - ngrams.sizes[ngrams.text] * inside
    scale = size / np.maximum(others, 1)
    word, bigram, before = (
        (table[places] - mine * inside) * scale
        for table, places, mine in zip((times, times, times - last), (ngrams.word, ngrams.bigram, ngrams.before), own)
    )
    single = (word + 1) / (np.where(others > 0, size, 0) + distinct)
    return -np.log2((bigram + PRIOR * single) / (before + PRIOR))


def cross_entropy_difference(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """(``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss``, ``difference``) per row of ``docs``.

    The target model learns from the documents whose ``doc_id`` is in ``target_ids``, the
    background model from all of ``docs`` (``doc_id``, ``text``), in both cases without the
    document that is scored. Losses are bits per
    word; a low ``difference`` marks a text like the target. Texts without words, null
    ones included, have losses 0. Without any target text, the target model is uniform.
    Repeated rows get equal results.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // PART_BYTES)
    part = F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")), F.lit(parts))
    texts = docs.select(part.alias("part"), "doc_id", "text")
    targets = target_ids.select(F.col("doc_id").cast(kind).alias("doc_id")).where("doc_id is not null").distinct()
    targets = targets.withColumn("text", F.lit(None).cast("string")).select(part.alias("part"), "doc_id")

    def count(texts: pa.Table, targets: pa.Table) -> pa.Table:
        ngrams = Ngrams(_column(texts, "text"))
        target = pc.is_in(_column(texts, "doc_id"), _column(targets, "doc_id")).to_numpy(zero_copy_only=False)
        counts = np.concatenate([ngrams.counts(np.ones(len(target), bool)), ngrams.counts(target.astype(bool))])
        at = ngrams.ranges(parts)
        keys = [packed(np.diff(ngrams.keys[a:b], prepend=np.uint64(0))) for a, b in zip(at[:-1], at[1:])]
        sent = [packed(counts[:, a:b].ravel()) for a, b in zip(at[:-1], at[1:])]
        of = (texts if len(texts) else targets).column("part")[0].as_py()
        columns = [pa.array([of] * parts, pa.int64()), pa.array(range(parts), pa.int64()), pa.array(keys, pa.binary()), pa.array(sent, pa.binary())]
        return pa.table(columns, names=["part", "range", "keys", "counts"])

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        ngrams = Ngrams(_column(texts, "text"))
        own = [ngrams.own(places) for places in (ngrams.word, ngrams.bigram, ngrams.before)]
        ids = _column(answers, "targets").flatten()
        target = pc.is_in(_column(texts, "doc_id"), ids).to_numpy(zero_copy_only=False).astype(bool)
        answers = answers.filter(pc.is_valid(answers.column("range"))).sort_by("range")
        counts = np.concatenate([unpacked(c).reshape(4, -1) for c in answers.column("counts").to_pylist()], axis=1)
        distinct, words, target_words = (pc.sum(answers.column(c)).as_py() for c in ("distinct", "words", "target_words"))
        size = max(target_words, 1)
        means = [
            np.bincount(ngrams.text, loss, len(ngrams.sizes)) / np.maximum(ngrams.sizes, 1)
            for loss in (
                losses(ngrams, own, counts[2:], target_words, distinct, size, target),
                losses(ngrams, own, counts[:2], words, distinct, size, np.ones(len(target), bool)),
            )
        ]
        columns = [_column(texts, "doc_id"), *map(pa.array, (ngrams.sizes, *means, means[0] - means[1]))]
        return pa.table(columns, names=["doc_id", "n_tokens", "target_loss", "background_loss", "difference"])

    counted = texts.groupBy("part").cogroup(targets.groupBy("part")).applyInArrow(
        count, "part bigint, range bigint, keys binary, counts binary"
    )
    answers = counted.groupBy("range").applyInArrow(
        _shared, "part bigint, range bigint, counts binary, distinct bigint, words bigint, target_words bigint"
    )
    # A part holds a bounded number of documents, and so of targets.
    chosen = targets.groupBy("part").agg(F.collect_list("doc_id").alias("targets"))
    answers = answers.unionByName(chosen, allowMissingColumns=True)
    return texts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        score, f"doc_id {kind}, n_tokens bigint, target_loss double, background_loss double, difference double"
    )


def good_text_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy difference of every document, with the documents labelled as good for a target."""
    good = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1")
    return cross_entropy_difference(documents(spark, data_dir, "doc_id", "text"), good)
