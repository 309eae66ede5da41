"""Text quality from document statistics, by ridge regression on random Fourier features.

Cosines of random projections stand in for a Gaussian kernel over the statistics, so the
fit is linear: partitions sum their part of the normal equations, and only those sums
travel. Scores are turned into probabilities by isotonic regression on scores that each
half of the labels gets from the other half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.tables import documents, learnable, stored
from logfold.llm.tokens import byte_blocks, per_text, word_hashes, word_spans

FEATURES = 128
WIDTH = 3.0
RIDGE = 1e-3
BINS = 1000
STATISTICS = (
    "words", "word_length", "upper", "digits", "symbols", "marks", "bars", "bytes_over_127",
    "lines", "sentence_ends", "distinct_words", "repeated_next",
)


def _class(chars: bytes) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(chars)] = 1
    return table


_CLASSES = [
    _class(bytes(range(65, 91))),
    _class(b"0123456789"),
    _class(b"#*$%&<>"),
    _class(b"!?"),
    _class(b"|"),
    _class(bytes(range(128, 256))),
    _class(b"\n"),
    _class(b"."),
]


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text: logarithms of lengths, and shares of bytes or words."""
    out = np.zeros((len(texts), len(STATISTICS)))
    for row, data, offsets in byte_blocks(texts):
        starts, ends, words = word_spans(data, offsets)
        n = np.diff(words)
        size = np.maximum(np.diff(offsets), 1)
        part = out[row : row + len(n)]
        part[:, 0] = np.log1p(n) / 4
        part[:, 1] = np.log1p(per_text(ends - starts, words) / np.maximum(n, 1))
        for k, table in enumerate(_CLASSES):
            part[:, 2 + k] = np.sqrt(per_text(table[data], offsets) / size)
        hashes = word_hashes(data, starts, ends)
        text = np.repeat(np.arange(len(n)), n)
        order = np.lexsort((hashes, text))
        new = np.ones(len(order), np.int64)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
        part[:, 10] = per_text(new, words) / np.maximum(n, 1)
        same = np.zeros(len(hashes), np.int64)
        same[1:] = hashes[1:] == hashes[:-1]
        part[:, 11] = np.sqrt(per_text(same, words) / np.maximum(n, 1))
    return out


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = pa.array(list(statistics(batch.column(1))), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), rows], names=["doc_id", "x"])


def fourier_features(x: np.ndarray, seed: int = 11) -> np.ndarray:
    """``x`` mapped so that inner products approach a Gaussian kernel; the last column is constant."""
    random = np.random.default_rng(seed)
    turns = random.normal(0, WIDTH, (x.shape[1], FEATURES))
    waves = np.cos(x @ turns + random.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
    return np.hstack([waves, np.ones((len(x), 1))])


def _normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of the sums of z'z and z'y per half, one set per task."""
    sums = np.zeros((2, FEATURES + 1, FEATURES + 2))
    for batch in batches:
        if len(batch):
            z = fourier_features(np.stack(batch["x"]))
            full = np.hstack([z, batch["label"].to_numpy(float)[:, None]])
            for half in (0, 1):
                mine = batch["half"].to_numpy() == half
                sums[half] += z[mine].T @ full[mine]
    half, row = np.divmod(np.arange(2 * (FEATURES + 1)), FEATURES + 1)
    yield pd.DataFrame({"half": half, "row": row, "sums": list(sums.reshape(-1, FEATURES + 2))})


def _summed(group: pd.DataFrame) -> pd.DataFrame:
    first = group.iloc[:1].copy()
    first["sums"] = [np.sum(np.stack(group["sums"]), axis=0)]
    return first


def solve(sums: np.ndarray) -> np.ndarray:
    """Ridge weights from summed normal equations."""
    square, right = sums[:, :-1], sums[:, -1]
    return np.linalg.solve(square + RIDGE * max(square[-1, -1], 1) * np.eye(len(square)), right)


def isotonic(good: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Non-decreasing share of ``good`` per bin, by pooling neighbours that fall; empty bins lie between their neighbours."""
    seen = np.flatnonzero(total)
    pools: list[list[float]] = []
    for g, n in zip(good[seen], total[seen]):
        pools.append([g, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    shares = np.concatenate([np.full(int(k), g / n) for g, n, k in pools])
    return np.interp(np.arange(len(total)), seen, shares)


def _binned(scores: np.ndarray) -> np.ndarray:
    return np.clip((scores + 0.5) / 2 * BINS, 0, BINS - 1).astype(np.int64)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(``doc_id``, ``score``) for each row of ``docs`` (``doc_id``, ``text``).

    Learns from ``labels`` (``doc_id``, ``quality`` 0 or 1), all of them; null qualities
    are ignored. Score is the probability of label 1, 0.5 throughout if there are no
    labels. Null texts count as empty, and repeated rows get equal scores.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = stored(docs.select("doc_id", "text").mapInArrow(_statistics, f"doc_id {kind}, x array<double>"), "quality")
    labels = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    labelled = stored(
        rows.join(labels, "doc_id").select("x", "label", (F.xxhash64("doc_id") % 2 != 0).cast("int").alias("half")),
        "quality",
    )
    parts = labelled.mapInPandas(_normal_equations, "half int, row int, sums array<double>")
    parts = parts.groupBy("half", "row").applyInPandas(_summed, "half int, row int, sums array<double>").collect()
    sums = np.zeros((2, FEATURES + 1, FEATURES + 2))
    for part in parts:
        sums[part["half"], part["row"]] = part["sums"]
    halves = [solve(sums[1]), solve(sums[0])]
    weights = solve(sums[0] + sums[1])

    def crossed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                scores = fourier_features(np.stack(batch["x"])) @ np.stack(halves, 1)
                own = scores[np.arange(len(batch)), batch["half"].to_numpy()]
                yield pd.DataFrame({"bin": _binned(own), "label": batch["label"]})

    good, total = np.zeros(BINS), np.zeros(BINS)
    bins = labelled.mapInPandas(crossed, "bin int, label double").groupBy("bin")
    for row in bins.agg(F.sum("label").alias("good"), F.count("*").alias("total")).collect():
        good[row["bin"]], total[row["bin"]] = row["good"], row["total"]
    chances = isotonic(good, total) if total.any() else np.full(BINS, 0.5)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own = fourier_features(np.stack(batch["x"])) @ weights
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": chances[_binned(own)]})

    return rows.mapInPandas(scored, f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out fold."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    scores = score_quality(documents(spark, data_dir, "doc_id", "text"), labels.where(learnable(F.col("doc_id"), 3, 1)))
    return scores.select(
        "doc_id",
        (~learnable(F.col("doc_id"), 3, 1)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
