"""Hard negatives: vectors of other labels that are nearly as close to an anchor as its positives.

Closeness is the inner product of vectors rounded to integers. All vectors that could be
found (candidates) are compared with all anchors, many at a time: anchors are clustered by
direction, and for each cluster a part of the candidates is sorted once by the most that
any member's score with them can reach, which the angle between candidate and cluster
bounds. Every member walks that list from the top and stops where nothing further down can
enter its result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logfold.llm.tables import hash_share, stored

SCALE = 256
PERCENT = 80
# Anchors of one cluster and candidates of one list, at most.
MEMBERS = 256
LISTED = 4096
STEP = 256
# Clusters are fitted to about this many anchors, never more than twice as many, chosen by a hash.
SAMPLE = 4096
CLUSTERS = 32
SLACK = 1e-7


def rounded(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(``vec_id``, ``label``, ``vector``) of the rows that can take part, as integers of ``scale`` to 1."""
    fit = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    rows = stored(vectors.where(fit & finite).select("vec_id", "label", whole.alias("vector")).distinct(), "negatives")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast("bigint"), width - F.size("vector"))
    return rows.withColumn("vector", F.concat("vector", zeros))


def in_lists(rows: DataFrame, most: int, apart: str | None = None) -> DataFrame:
    """``rows`` packed as they come, up to ``most`` in one row of arrays; a new value of ``apart`` starts a new row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = set(range(0, batch.num_rows, most))
            if apart:
                cuts |= set((np.flatnonzero(np.diff(batch.column(apart).to_numpy())) + 1).tolist())
            cuts = sorted(cuts)
            for begin, end in zip(cuts, [*cuts[1:], batch.num_rows]):
                part = batch.slice(begin, end - begin)
                lists = [pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), c) for c in part.columns]
                yield pa.RecordBatch.from_arrays(lists, names=batch.schema.names)

    return rows.mapInArrow(pack, ", ".join(f"{name} array<{kind}>" for name, kind in rows.dtypes))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def fit_clusters(vectors: np.ndarray, clusters: int, turns: int = 8) -> np.ndarray:
    """Directions around which ``vectors`` gather (spherical k-means)."""
    units = _directions(vectors)
    centres = units[:clusters]
    for _ in range(turns):
        nearest = (units @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = np.where(np.bincount(nearest, minlength=len(centres))[:, None] > 0, _directions(sums), centres)
    return centres


def clustered(anchors: DataFrame) -> DataFrame:
    """``anchors`` with the ``cluster`` whose direction is nearest to their ``vector``."""
    share = SAMPLE / max(1, anchors.count())
    sample = anchors.where(hash_share(F.col("anchor")) < share).limit(2 * SAMPLE).select("vector").collect()
    if not sample:
        return anchors.withColumn("cluster", F.lit(0))
    known = np.array([row.vector for row in sample], float).reshape(len(sample), -1)
    centres = fit_clusters(known, max(1, min(CLUSTERS, len(sample) // 64)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = (_matrix(batch.column("vector")) @ centres.T).argmax(1)
            yield batch.append_column("cluster", pa.array(nearest, pa.int32()))

    return anchors.mapInArrow(assign, ", ".join(f"{name} {kind}" for name, kind in anchors.dtypes) + ", cluster int")


def walk(anchors: dict[str, pa.Array], listed: dict[str, pa.Array], same: bool, k: int) -> tuple[np.ndarray, ...]:
    """(anchor, range, candidate, score): for each score range of each anchor, its ``k`` best candidates and ties.

    ``anchors`` have arrays ``least`` and ``most``, the ends of their ranges. A candidate
    must have another ``vec_id`` and, as ``same`` says, the same or another ``label``.
    """
    members, vectors = _matrix(anchors["vector"]), _matrix(listed["vector"])
    ids, labels = (listed[c].to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
    own_ids, own_labels = (anchors[c].to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
    least, most = _matrix(anchors["least"]), _matrix(anchors["most"])

    # No member is further from the cluster's centre than `spread`, so none is nearer to a
    # candidate than the centre's angle to it less that.
    centre = _directions(_directions(members).sum(0, keepdims=True))[0]
    angle = lambda units: np.arccos(np.clip(units @ centre, -1, 1))
    spread = angle(_directions(members)).max() + SLACK
    reach = np.linalg.norm(vectors, axis=1) * np.cos(np.maximum(angle(_directions(vectors)) - spread - SLACK, 0))
    order, lengths = np.argsort(-reach), np.linalg.norm(members, axis=1)

    best = np.full((*least.shape, k), -np.inf)
    found, active = [], np.arange(len(members))
    for at in range(0, len(order), STEP):
        bound = lengths[active] * reach[order[at]]
        active = active[bound + np.abs(bound) * SLACK + SLACK >= least[active].min(1)]
        if not len(active):
            break
        part = order[at : at + STEP]
        scores = members[active] @ vectors[part].T
        fit = ((labels[part] == own_labels[active, None]) == same) & (ids[part] != own_ids[active, None])
        for r in range(least.shape[1]):
            hit = fit & (scores >= least[active, r, None]) & (scores <= most[active, r, None])
            row, column = np.nonzero(hit)
            found.append((active[row], np.full(len(row), r), part[column], scores[row, column]))
            seen = np.concatenate([best[active, r], np.where(hit, scores, -np.inf)], 1)
            best[active, r] = np.partition(seen, -k, 1)[:, -k:]
            least[active, r] = np.maximum(least[active, r], best[active, r].min(1))
    if not found:
        return tuple(np.zeros((4, 0), int))
    member, span, candidate, score = (np.concatenate(c) for c in zip(*found))
    kept = score >= least[member, span]
    return member[kept], span[kept], candidate[kept], score[kept]


def best_candidates(anchors: DataFrame, lists: DataFrame, same: bool, k: int) -> DataFrame:
    """(``anchor``, ``range``, ``rank``, ``found_id``, ``score``): each range's ``k`` best candidates of ``lists``.

    ``anchors`` (``anchor``, ``vec_id``, ``label``, ``vector``, ``cluster``, ``least``, ``most``) meet
    all candidates, but as blocks of many anchors and lists of many candidates.
    """
    blocks = in_lists(
        anchors.repartitionByRange("cluster", "anchor").sortWithinPartitions("cluster", "anchor"), MEMBERS, "cluster"
    )
    blocks = stored(blocks, "negatives")
    pairs = lists.crossJoin(blocks.select(*[F.col(c).alias(f"a_{c}") for c in blocks.columns]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                row = {name: batch.column(name)[n].values for name in batch.schema.names}
                own = {name[2:]: values for name, values in row.items() if name.startswith("a_")}
                member, span, candidate, score = walk(own, row, same, k)
                columns = [
                    own["anchor"].take(pa.array(member)), pa.array(span, pa.int32()), row["vec_id"].take(pa.array(candidate)),
                    pa.array(np.clip(score, -(2.0**62), 2.0**62).astype(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", "range", "found_id", "score"])

    kind = dict(anchors.dtypes)["vec_id"]
    found = pairs.mapInArrow(run, f"anchor bigint, range int, found_id {kind}, score bigint")
    order = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = PERCENT
) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (``vec_id``, ``label``, ``embedding``) that ``is_anchor`` picks.

    An anchor's positives are the ``positives`` other rows of its label with the highest
    scores. For each of them, the ``negatives`` best rows of other labels are found whose
    score is at most the positive's and at least ``percent`` of it. Equal scores rank by
    ``vec_id``. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null id, label, vector or component, or one that is not finite, take no
    part. Repeated rows count once; a row is never its own positive, nor are others with its
    id. Shorter vectors count as ending in zeros. Scores are exact up to 2**53. Other
    columns play no part.
    """
    rows = stored(rounded(vectors), "negatives")
    # Equal vectors of one label have equal scores, so those with the least ids stand for all.
    copies = Window.partitionBy("label", "vector").orderBy("vec_id")
    needed = max(positives + 1, negatives)
    candidates = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= needed).drop("copy")
    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    lists = stored(in_lists(candidates, LISTED).repartition(tasks), "negatives")

    anchors = rows.where(is_anchor).withColumn("anchor", F.monotonically_increasing_id())
    anchors = stored(clustered(stored(anchors, "negatives")), "negatives")
    everything = {"least": F.array(F.lit(-np.inf)), "most": F.array(F.lit(np.inf))}
    near = stored(best_candidates(anchors.withColumns(everything), lists, same=True, k=positives), "negatives")

    by_rank = F.array_sort(F.collect_list(F.struct("rank", "score")))["score"]
    scores = near.groupBy("anchor").agg(by_rank.cast("array<double>").alias("scores"))
    # Below 0, and where an anchor has fewer positives, no score fits.
    ranges = scores.select(
        "anchor",
        F.transform("scores", lambda p: F.when(p >= 0, percent * p / 100).otherwise(np.inf)).alias("least"),
        F.col("scores").alias("most"),
    )
    for end, none in (("least", np.inf), ("most", -np.inf)):
        more = F.array_repeat(F.lit(none), positives - F.size(end))
        ranges = ranges.withColumn(end, F.concat(end, more))
    hard = best_candidates(anchors.join(ranges, "anchor"), lists, same=False, k=negatives)

    pairs = near.select(
        "anchor", (F.col("rank") - 1).alias("range"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    found = hard.withColumnsRenamed({"found_id": "negative_id", "score": "negative_score"}).join(pairs, ["anchor", "range"])
    return found.join(anchors.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
