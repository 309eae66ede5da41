"""Near-duplicate documents by SimHash fingerprints and pivot distances.

Fingerprints within two bits of each other are linked. Of four 16-bit blocks, two at least
are then equal, so only fingerprints that share two blocks are compared. Each fingerprint
carries its distances to a set of reference fingerprints: by the triangle inequality, a
pair whose distances to any reference differ by more than two cannot be linked, and is
dropped before its bits are compared.

Where many fingerprints share two blocks, no pairs are formed. Two fingerprints lie within
two bits exactly if some value lies within one bit of both, and at most 65 fingerprints
lie within one bit of a value, so they meet there in groups of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.components import components
from logfold.llm.tables import documents, stored

SHINGLE = 3
MAX_BITS = 2
SEED = 42
PIVOTS = 8
FEW = 16
PIECE = 1 << 16


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """SimHash of the word shingles of ``text``: bits set in over half of the shingles' hashes; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(len(words) - shingle + 1, 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, PIECE):
        bits = np.unpackbits(hashes[at : at + PIECE].view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(0, dtype=np.uint32)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``fingerprint`` as a signed number) of each row of ``docs``; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t or "") for t in batch.column(1).to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def _pivot(i: int) -> int:
    return xxhash.xxh64_intdigest(str(i)) - (1 << 63)


def links(distinct: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``MAX_BITS`` bits."""
    mine = F.col("fingerprint")
    table = distinct.select(
        "fingerprint", *[F.bit_count(mine.bitwiseXOR(F.lit(_pivot(i)))).cast("tinyint").alias(f"d{i}") for i in range(PIVOTS)]
    )
    keys = []
    for n, pair in enumerate(combinations(range(4), 2)):
        mask = sum(0xFFFF << (16 * block) for block in pair)
        keys.append(F.xxhash64(F.lit(n), mine.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))))
    rows = stored(table.select("*", F.explode(F.array(*keys)).alias("key")), "simhash")
    many = rows.groupBy("key").count().where(F.col("count") > FEW).select("key")
    many = stored(many, "simhash")

    few = rows.join(many, "key", "left_anti")
    other = few.select("key", *[F.col(c).alias(f"other_{c}") for c in table.columns])
    apart = [F.abs(F.col(f"d{i}") - F.col(f"other_d{i}")) <= MAX_BITS for i in range(PIVOTS)]
    bits = F.bit_count(mine.bitwiseXOR(F.col("other_fingerprint")))
    near = few.join(other, "key").where(
        (mine < F.col("other_fingerprint")) & reduce(lambda x, y: x & y, apart) & (bits <= MAX_BITS)
    )

    crowded = rows.join(many, "key", "left_semi").select("fingerprint").distinct()
    steps = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)])
    met = crowded.select("fingerprint", F.explode(F.transform(steps, lambda s: mine.bitwiseXOR(s))).alias("middle"))
    met = met.groupBy("middle").agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    met = met.select(F.explode("all").alias("a"), F.array_min("all").alias("b"))
    return near.select(mine.alias("a"), F.col("other_fingerprint").alias("b")).unionByName(met)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``fingerprint``, ``component_id``) for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the least ``doc_id`` reachable over links, the document's own
    included; null ids are never chosen. Texts without words have fingerprint 0 and are
    linked like any other. Other columns play no part.
    """
    found = stored(fingerprints(docs), "simhash")
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = components(links(distinct.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    classes = stored(
        distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "simhash"
    )
    firsts = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = stored(classes.join(firsts, "root").select("fingerprint", "component_id"), "simhash")
    return found.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document left of each group of near-duplicates: that of the least ``doc_id``.

    Rows without an id come after all others, and those that share an id follow a hash of
    their texts, so different texts are judged apart. Of equal rows one stays.
    """
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    groups = near_duplicates(docs.select(own.alias("doc_id"), "text"))
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_row"))
    rows = docs.withColumn("_row", own)
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(documents(spark, data_dir, "doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
