"""Drawing documents whose words resemble those of a target collection.

Every run of one to three words of a text is hashed into a fixed number of buckets. A
bucket's gain is the logarithm of how much more often the target has it than the documents
do; a document's weight is the sum of the gains of its runs. Noise added to the weights
(Gumbel's, from a hash of the id) makes the highest scores a draw without replacement in
proportion to the exponential of the weights.

The highest scores are found without sorting the rest: random keys split the range that
must hold the last winner, exact counts tell in which part it lies, and the search goes on
there. Only winners are sorted and ranked.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.tables import documents, stored
from logfold.operators.ordered import numbered

BUCKETS = 10_000
LONGEST_RUN = 3
MIN_WORDS = 20
PERCENT = 5
SEED = 42
PIVOTS = 30

# Bytes of words: digits, letters in lower case and everything beyond ASCII; others part words.
_LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words_of(text: str) -> list[bytes]:
    """Words of ``text`` in UTF-8, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_LETTERS).split()


def run_buckets(words: list[bytes], buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """The bucket of every run of up to ``longest`` consecutive ``words``, joined by single spaces."""
    if not words:
        return np.zeros(0, np.int64)
    sums = list(map(zlib.crc32, words))
    found, spaced = [sums], [b" " + word for word in words]
    for length in range(1, min(longest, len(words))):
        # A checksum goes on from that of the run without its last word.
        sums = list(map(zlib.crc32, spaced[length:], sums))
        found.append(sums)
    return np.concatenate([np.array(s, np.int64) for s in found]) % buckets


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts of ``docs`` fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(run_buckets(words_of(text.as_py() or ""), buckets), minlength=buckets)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], names=["bucket", "runs"])

    found = docs.select("text").mapInArrow(run, "bucket bigint, runs bigint").groupBy("bucket").agg(F.sum("runs"))
    counts = np.zeros(buckets, np.int64)
    for bucket, runs in found.collect():  # at most one row per bucket
        counts[bucket] = runs
    return counts


def gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's smoothed share in ``target`` over that in ``source``."""
    more, all_source = len(source), float(source.sum() + len(source))
    all_target = float(target.sum() + more)
    ratios = ((t + 1.0) * all_source / ((s + 1.0) * all_target) for t, s in zip(target.tolist(), source.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weighed(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """(``doc_id``, ``n_words``, ``n_features``, ``weight``) of each row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = words_of(text.as_py() or "")
                found = run_buckets(words, len(gain))
                rows.append((len(words), len(found), int(gain[found].sum())))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns)], names=["doc_id", "n_words", "n_features", "weight"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths from a hash of ``doc_id``; a null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def kth_key(keys: DataFrame, k: int, pivots: int = PIVOTS) -> Column:
    """The ``k``-th least ``key`` of ``keys``, from 1, as a literal; keys are structs of which no two are equal.

    Each turn draws up to ``pivots`` keys at random from the range that is left, counts in
    one pass the keys below each of them, and keeps the part that holds the ``k``-th.
    """
    left, turn = keys, 0
    while True:
        rows = left.orderBy(F.xxhash64("key", F.lit(turn))).limit(pivots).orderBy("key").collect()
        drawn = [F.struct(*map(F.lit, row.key)).cast(keys.schema["key"].dataType) for row in rows]
        below = keys.agg(*[F.count_if(F.col("key") < pivot) for pivot in drawn]).first()
        left = keys
        for pivot, fewer in zip(drawn, below):
            if fewer == k - 1:
                return pivot
            left = left.where(F.col("key") > pivot if fewer < k else F.col("key") < pivot)
        turn += 1


def draw(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """Figures of each row of ``docs`` (``doc_id``, ``text``) and the place of those drawn.

    ``percent`` of the texts with at least ``min_words`` words are drawn, rounded down, to
    resemble ``target`` (``text``). Returns ``doc_id``, ``n_features``, ``weight``, ``score``
    and ``rank`` (from 1 for the highest score; null for rows not drawn). Equal scores rank
    by ``doc_id``, a null id first, and repeated rows in the order they are stored in. Null
    and empty texts have weight 0 and are never drawn. Other columns play no part.
    """
    gain = gains(bucket_counts(target), bucket_counts(docs))
    scored = weighed(docs, gain).withColumn("score", F.col("weight") + noise(F.col("doc_id")))
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "resampling")
    key = F.struct((-F.col("score")).alias("score"), "doc_id", "row")
    figures = ["doc_id", "n_features", "weight", "score"]
    able = F.col("n_words") >= min_words
    k = percent * scored.where(able).count() // 100
    if not k:
        return scored.select(*figures, F.lit(None).cast("bigint").alias("rank"))
    won = able & (key <= kth_key(scored.where(able).select(key.alias("key")), k))
    ranked = numbered(scored.where(won), [F.desc("score"), "doc_id", "row"], "rank")
    lost = scored.where(~won).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(lost).select(*figures, "rank")


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """The rows of ``docs`` that ``draw`` takes, with all their columns; rows that share a drawn id come together."""
    ids = draw(docs, target, percent, min_words).where("rank is not null").select(F.col("doc_id").alias("_drawn"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_drawn"]), "left_semi")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of all documents by likeness to the benchmark texts, and the documents drawn."""
    target = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return draw(documents(spark, data_dir, "doc_id", "text"), target)
