"""Language identification from averaged embeddings of hashed subwords.

A text is the mean of the vectors of its letter trigrams, hashed into a fixed number of
rows, and a linear softmax over that mean names the language. Vectors and softmax are
trained together by stochastic gradient descent in numpy on a bounded sample; every text
is then scored whole. Confidence is calibrated on part of the sample that training did
not see, and texts below the accepted confidence are marked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.tables import documents, learnable

ROWS = 4096
WIDTH = 16
SAMPLE = 3000
PIECE = 1 << 20


def subword_counts(text: str, rows: int = ROWS) -> np.ndarray:
    """Number of letter trigrams of ``text`` in each row; other characters count as one space each."""
    counts = np.zeros(rows, np.int64)
    for at in range(0, len(text), PIECE):
        codes = np.frombuffer(text[at : at + PIECE + 2].lower().encode("utf-32-le", "surrogatepass"), np.uint32).copy()
        codes[(codes < 97) | ((codes > 122) & (codes < 192))] = 32
        if len(codes) > 2:
            mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA77) + codes[2:]
            mixed *= np.uint32(0xC2B2AE3D)
            counts += np.bincount(mixed >> np.uint32(32 - rows.bit_length() + 1), minlength=rows)
    return counts


def train(
    shares: np.ndarray, labels: np.ndarray, classes: int, rate: float = 20.0, seed: int = 7
) -> tuple[np.ndarray, np.ndarray]:
    """(scores per subword row, bias) of a softmax over averaged embeddings, by stochastic gradient descent.

    ``shares`` holds each text's share of every row. Embeddings times softmax weights is
    all that prediction needs, so their product is returned.
    """
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (shares.shape[1], WIDTH)).astype(np.float32)
    weights = random.normal(0, 0.1, (WIDTH, classes)).astype(np.float32)
    bias = np.zeros(classes, np.float32)
    wanted = np.eye(classes, dtype=np.float32)[labels]
    epochs = max(60, 40_000 // len(labels))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for part in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 32)):
            x = shares[part]
            hidden = x @ vectors
            off = (softmax(hidden @ weights + bias) - wanted[part]) / len(part)
            back = off @ weights.T
            weights -= step * 0.1 * hidden.T @ off
            vectors -= step * x.T @ back
            bias -= step * 0.01 * off.sum(0)
    return vectors @ weights, bias


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(-1, keepdims=True))
    return raised / raised.sum(-1, keepdims=True)


def calibrate(scores: np.ndarray, labels: np.ndarray, error: float = 0.01) -> tuple[float, float]:
    """(temperature, least confidence): the temperature of least loss, and where errors fall to ``error``."""
    rows = np.arange(len(labels))
    loss = {t: -np.log(softmax(scores / t)[rows, labels] + 1e-12).mean() for t in np.geomspace(0.1, 10, 41)}
    best = min(loss, key=loss.get)
    sure = softmax(scores / best)
    order = np.argsort(-sure.max(1), kind="stable")
    wrong = np.cumsum(sure.argmax(1)[order] != labels[order]) / (rows + 1)
    good = np.flatnonzero(wrong <= error)
    return float(best), float(sure.max(1)[order][good[-1]]) if len(good) else 1.0


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [subword_counts(t).astype(np.float32) for t in batch.column(0).to_pylist()]
        shares = [(r / max(r.sum(), 1)).astype(np.float16).tobytes() for r in rows]
        yield pa.RecordBatch.from_arrays([pa.array(shares, pa.binary()), batch.column(1)], names=["shares", "lang"])


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Callable[[str], tuple[int, float, float]] | None:
    """Learn from at most ``sample`` rows of ``labelled`` (``text``, ``lang``, ``order``), those first in ``order``.

    Returns (languages, scores per row, bias, temperature, least confidence), or None
    where there is nothing to learn from.
    """
    first = labelled.where("lang is not null").select("order").orderBy("order").limit(sample)
    last = first.agg(F.max("order")).first()[0]
    if last is None:
        return None
    rows = labelled.where((F.col("order") <= last) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = rows.select("text", "lang").limit(2 * sample).mapInArrow(_features, "shares binary, lang string").collect()
    if not rows:
        return None
    languages = sorted({r["lang"] for r in rows})
    rows.sort(key=lambda r: (bytes(r["shares"]), r["lang"]))
    labels = np.array([languages.index(r["lang"]) for r in rows])
    shares = np.stack([np.frombuffer(r["shares"], np.float16) for r in rows]).astype(np.float32)
    apart = np.random.default_rng(1).random(len(rows)) < 0.2
    scores, bias = train(shares[~apart], labels[~apart], len(languages)) if (~apart).any() else train(shares, labels, len(languages))
    checked = apart if apart.any() else ~apart
    return languages, scores, bias, *calibrate(shares[checked] @ scores + bias, labels[checked])


def identify(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(``doc_id``, ``lang_pred``, ``score``, ``accepted``) for each row of ``docs`` (``doc_id``, ``text``).

    ``lang_pred`` is the likeliest language of the labels and ``score`` its calibrated
    probability; ``accepted`` is false where it is too low to rely on. Texts that are null
    or have no letter get ``und``, score 0, not accepted; so do all if there are no labels.
    Repeated rows get equal results.
    """
    model = fit(labelled, sample)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1).to_pylist():
                if model is None or not any(map(str.isalpha, text or "")):
                    found.append(("und", 0.0, False))
                    continue
                languages, scores, bias, temperature, least = model
                counts = subword_counts(text)
                sure = softmax((counts @ scores / max(counts.sum(), 1) + bias) / temperature)
                best = int(sure.argmax())
                found.append((languages[best], float(sure[best]), bool(sure[best] >= least)))
            names, sure, accepted = zip(*found) if found else ((), (), ())
            columns = [batch.column(0), pa.array(names, pa.string()), pa.array(sure, pa.float64()), pa.array(accepted, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "accepted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double, accepted boolean"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those outside the held-out fold."""
    docs = documents(spark, data_dir, "doc_id", "text", "lang")
    learned = docs.where(learnable(F.col("doc_id"), 4, 2)).withColumn("order", F.xxhash64("doc_id"))
    return identify(docs, learned).select(
        "doc_id", (~learnable(F.col("doc_id"), 4, 2)).alias("held_out"), "lang_pred", "score", "accepted"
    )
