"""Benchmark items hidden in documents, found by latent semantic search and checked word by word.

Benchmark passages become TF-IDF vectors over hashed words, and a randomised singular value
decomposition, whose products are summed over partitions, gives the latent space they span.
Every window of every document is compared with the passages by their product in that space.
Windows that come near are checked: their longest common subsequence with the passage must
cover most of it, and so must it the passage's end, where answers stand. Reordered filler
and replaced words therefore still count, chance resemblance does not. Near is what has at
least the weight of the passage's commonest words that would pass the check, so the search
loses nothing that the check accepts. Items of a few words must occur as they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from logfold.llm.tables import documents
from logfold.llm.tokens import byte_blocks, mixed, word_hashes, word_spans

SPELLINGS = 1 << 16
RANK = 512
STEP = 8
PASSAGE = 64
SHORTEST = 8
ITEMS = 500
ROUNDING = 0.98
COMMON = 0.7
ANSWER = 8
ANSWER_COMMON = 0.5
RUN_BYTES = 1 << 18


def _words(texts: pa.Array, size: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, word hashes, where texts begin) per run of texts; A-Z count as a-z."""
    for row, data, offsets in byte_blocks(texts, size):
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        starts, ends, words = word_spans(data, offsets)
        yield row, word_hashes(data, starts, ends), words


def _documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SPELLINGS, np.int64)
    for batch in batches:
        for _, hashes, words in _words(batch.column(0)):
            text = np.repeat(np.arange(len(words) - 1), np.diff(words))
            keys = np.sort(text * SPELLINGS + (hashes % np.uint64(SPELLINGS)).astype(np.int64))
            counts += np.bincount(keys[np.flatnonzero(np.diff(keys, prepend=-1))] % SPELLINGS, minlength=SPELLINGS)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["spelling", "texts"])


def rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every spelling over all ``docs``."""
    counts = docs.select("text").mapInArrow(_documents_with, "spelling bigint, texts bigint")
    texts = np.zeros(SPELLINGS)
    for row in counts.groupBy("spelling").agg(F.sum("texts").alias("texts")).collect():
        texts[row["spelling"]] = row["texts"]
    return np.log((max(docs.count(), texts.max()) + 1) / (texts + 0.5)).astype(np.float32)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes of each item, cut evenly into passages of at most ``PASSAGE`` words."""
    for batch in batches:
        items, packed = [], []
        ids = batch.column(0).to_pylist()
        for row, hashes, words in _words(batch.column(1)):
            for k, (a, b) in enumerate(zip(words[:-1], words[1:])):
                if b > a:
                    parts = np.array_split(hashes[a:b], math.ceil((b - a) / PASSAGE))
                    items += [ids[row + k]] * len(parts)
                    packed += [part.tobytes() for part in parts]
        yield pa.RecordBatch.from_arrays([pa.array(items, batch.schema.types[0]), pa.array(packed, pa.binary())], names=["item_id", "words"])


def _vector(words: np.ndarray, known: np.ndarray, rare: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places in ``known``, values) of a passage's TF-IDF vector of length 1."""
    spellings, times = np.unique(words % np.uint64(SPELLINGS), return_counts=True)
    spellings = spellings.astype(np.int64)
    values = rare[spellings] * times
    return np.searchsorted(known, spellings), values / (np.linalg.norm(values) or 1)


def latent_space(passages: DataFrame, known: np.ndarray, rare: np.ndarray, rank: int, turns: int = 2) -> np.ndarray:
    """Right singular vectors (``known`` spellings x ``rank``) of the passages' TF-IDF matrix.

    Randomised subspace iteration: each partition multiplies its passages with the present
    basis and back, and the products are summed by ranges of spellings.
    """
    basis = np.random.default_rng(5).normal(size=(len(known), rank)).astype(np.float32)
    for _ in range(turns):

        def multiplied(batches: Iterator[pd.DataFrame], basis: np.ndarray = basis) -> Iterator[pd.DataFrame]:
            total = np.zeros(basis.shape)
            for batch in batches:
                for words in batch["words"]:
                    places, values = _vector(np.frombuffer(words, np.uint64), known, rare)
                    total[places] += np.outer(values, values @ basis[places])
            parts = range(0, len(total), 256)
            yield pd.DataFrame({"part": list(parts), "sums": [total[p : p + 256].tobytes() for p in parts]})

        def summed(group: pd.DataFrame) -> pd.DataFrame:
            total = np.sum([np.frombuffer(sums) for sums in group["sums"]], axis=0)
            return pd.DataFrame({"part": group["part"].iloc[:1], "sums": [total.tobytes()]})

        schema = "part bigint, sums binary"
        parts = passages.mapInPandas(multiplied, schema).groupBy("part").applyInPandas(summed, schema).collect()
        product = np.concatenate([np.frombuffer(bytes(p["sums"])) for p in sorted(parts, key=lambda p: p["part"])])
        basis = np.linalg.qr(product.reshape(-1, rank))[0].astype(np.float32)
    return basis


def common_subsequence(places: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence of ``words`` and a passage of ``size`` words.

    ``places`` maps each word of the passage to a number whose bits are its places.
    """
    full = (1 << size) - 1
    left = full
    for word in words:
        if at := left & places.get(word, 0):
            left = ((left + at) | (left - at)) & full
    return size - left.bit_count()


def _places(words: np.ndarray) -> dict[int, int]:
    places: dict[int, int] = {}
    for i, word in enumerate(words.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    return places


class Phrases:
    """Finds items of fewer than ``SHORTEST`` words, word for word."""

    def __init__(self, items: list, phrases: list[np.ndarray]):
        self.items: dict[int, dict[int, list]] = {}
        for item, words in zip(items, phrases):
            self.items.setdefault(len(words), {}).setdefault(int(self._hashes(words, len(words))[0]), []).append(item)

    @staticmethod
    def _hashes(words: np.ndarray, size: int) -> np.ndarray:
        """A hash of every run of ``size`` words."""
        n = len(words) - size + 1
        hashes = words[:n]
        for i in range(1, size):
            hashes = mixed(hashes) ^ words[i : n + i]
        return hashes

    def find(self, texts: pa.Array) -> Iterator[tuple[int, object, float, float]]:
        for row, hashes, words in _words(texts):
            text = np.repeat(np.arange(len(words) - 1), np.diff(words))
            found = set()
            for size, items in self.items.items():
                if size <= len(hashes):
                    runs = self._hashes(hashes, size)
                    same = text[: len(runs)] == text[size - 1 :]
                    for at in np.flatnonzero(same & np.isin(runs, np.array(list(items), np.uint64))):
                        found |= {(row + int(text[at]), item) for item in items[int(runs[at])]}
            for at, item in found:
                yield at, item, 1.0, 1.0


class Finder:
    """Finds benchmark passages in texts; travels to the tasks with the latent space."""

    def __init__(self, items: list, passages: list[np.ndarray], known: np.ndarray, rare: np.ndarray, basis: np.ndarray):
        self.items, self.sizes = items, [len(p) for p in passages]
        self.places = [_places(p) for p in passages]
        self.ends = [_places(p[-ANSWER:]) for p in passages]
        self.rare = rare
        self.place = np.zeros(SPELLINGS, np.int64)
        self.place[known] = 1 + np.arange(len(known))
        self.projection = np.vstack([np.zeros((1, basis.shape[1])), basis * rare[known, None]]).astype(np.float32)
        latent, least, lightest = [], [], []
        for passage in passages:
            places, values = _vector(passage, known, rare)
            latent.append(values @ basis[places])
            spellings = (passage % np.uint64(SPELLINGS)).astype(np.int64)
            weights = rare[spellings].astype(np.float64)
            needed = math.ceil(COMMON * len(passage) - 1e-9)
            least.append(np.sort(weights * values[np.searchsorted(places, np.searchsorted(known, spellings))])[:needed].sum())
            lightest.append(np.sort(weights**2)[:needed].sum())
        self.latent = np.array(latent, np.float32).T
        self.least, self.lightest = ROUNDING * np.array(least), ROUNDING * np.array(lightest)
        self.steps = np.array([math.ceil(n / STEP) + 3 for n in self.sizes])

    def find(self, texts: pa.Array) -> Iterator[tuple[int, object, float, float]]:
        """(row, item, share in common, share of its end in common) for every item found in a text."""
        for row, hashes, words in _words(texts):
            best: dict[tuple[int, object], tuple[float, float]] = {}
            for text, passage, start in self._near(hashes, words):
                size, steps = self.sizes[passage], int(self.steps[passage])
                window = hashes[start : min(words[text + 1], start + steps * STEP)].tolist()
                common = common_subsequence(self.places[passage], size, window) / size
                if common >= COMMON:
                    end = min(ANSWER, size)
                    answer = common_subsequence(self.ends[passage], end, window) / end
                    key = (row + text, self.items[passage])
                    if answer >= ANSWER_COMMON and (common, answer) > best.get(key, (0.0, 0.0)):
                        best[key] = (common, answer)
            for (at, item), (common, answer) in best.items():
                yield at, item, common, answer

    def _near(self, hashes: np.ndarray, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, passage, first word) of windows that may have enough words in common with a passage.

        Windows begin every ``STEP`` words and are longer than the passage by more than
        that, so that each place of the passage lies within one. Other words add nothing
        to a window's product with the passage. Windows with too few of the benchmark's
        words are left out before vectors are built.
        """
        if not len(hashes):
            return
        spellings = (hashes % np.uint64(SPELLINGS)).astype(np.int64)
        n = np.diff(words)
        blocks = -(-n // STEP)
        last = np.cumsum(blocks)
        text = np.repeat(np.arange(len(n)), blocks)
        block_start = words[text] + (np.arange(len(text)) - (last - blocks)[text]) * STEP
        weight = self.rare[spellings].astype(np.float64) ** 2
        shared = np.concatenate([[0], np.cumsum(np.add.reduceat(weight * (self.place[spellings] > 0), block_start))])
        begin = np.arange(len(text))
        windows, used = [], np.zeros(len(text) + 1, np.int64)
        for steps in np.unique(self.steps):
            end = np.minimum(begin + steps, last[text])
            least = self.lightest[self.steps == steps].min()
            likely = np.flatnonzero(shared[end] - shared[begin] >= least)
            windows.append((steps, likely, end[likely]))
            used += np.bincount(likely, minlength=len(used)) - np.bincount(end[likely], minlength=len(used))
        kept = np.flatnonzero(np.cumsum(used[:-1]) > 0)
        if not len(kept):
            return
        place = np.searchsorted(kept, np.arange(len(text) + 1))
        sizes = np.diff(np.append(block_start, len(hashes)))
        wanted = np.repeat(np.isin(np.arange(len(text)), kept, assume_unique=True), sizes)
        known = np.flatnonzero(wanted & (self.place[spellings] > 0))
        of_block = place[np.searchsorted(block_start, known, "right") - 1]
        firsts = np.flatnonzero(np.diff(of_block, prepend=-1))
        vectors = np.zeros((len(kept), self.projection.shape[1]), np.float32)
        vectors[of_block[firsts]] = np.add.reduceat(self.projection[self.place[spellings[known]]], firsts, axis=0)
        scores = np.zeros((len(kept) + 1, len(self.sizes)))
        np.cumsum(vectors @ self.latent, axis=0, out=scores[1:])
        for steps, begin, end in windows:
            group = np.flatnonzero(self.steps == steps)
            product = scores[np.ix_(place[end], group)] - scores[np.ix_(place[begin], group)]
            for w, p in zip(*np.nonzero(product >= self.least[group])):
                yield int(text[begin[w]]), int(group[p]), int(block_start[begin[w]])


def finders(docs: DataFrame, benchmark: DataFrame) -> Iterator[Finder | Phrases]:
    """Finders per block of about ``ITEMS`` benchmark items, so that what travels to tasks stays bounded.

    None has more than ``RANK`` passages, whose latent space therefore holds them whole.
    """
    count = benchmark.count()
    if not count:
        return
    rare = rarity(docs)
    blocks = math.ceil(count / ITEMS)
    kind = benchmark.schema["item_id"].dataType.simpleString()
    for block in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text")
        passages = items.mapInArrow(_passages, f"item_id {kind}, words binary")
        rows = sorted(passages.collect(), key=lambda r: (bytes(r["words"]), str(r["item_id"])))
        short = [r for r in rows if len(r["words"]) < 8 * SHORTEST]
        if short:
            yield Phrases([r["item_id"] for r in short], [np.frombuffer(bytes(r["words"]), np.uint64) for r in short])
        rows = [r for r in rows if len(r["words"]) >= 8 * SHORTEST]
        for at in range(0, len(rows), RANK):
            part = rows[at : at + RANK]
            words = [np.frombuffer(bytes(r["words"]), np.uint64) for r in part]
            known = np.unique(np.concatenate(words) % np.uint64(SPELLINGS)).astype(np.int64)
            passages = docs.sparkSession.createDataFrame([(r["words"],) for r in part], "words binary")
            basis = latent_space(passages, known, rare, min(len(words), len(known)))
            yield Finder([r["item_id"] for r in part], words, known, rare, basis)


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(``doc_id``, ``item_id``, ``common``, ``answer``) for each benchmark item found in a document.

    ``common`` and ``answer`` are the shares of the item's passage and of its last words
    that the document has in order. ``docs`` has ``doc_id`` and ``text``, ``benchmark``
    ``item_id`` and ``text``. Null and empty texts match nothing. Items of fewer than
    ``SHORTEST`` words must occur word for word. Repeated rows are reported once each.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, common double, answer double"

    def found_by(finder: Finder | Phrases) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(finder.find(batch.column(1)))
                rows, items, common, answer = zip(*found) if found else ((), (), (), ())
                ids = batch.column(0).take(pa.array(rows, pa.int64()))
                columns = [ids, pa.array(items, item_type), pa.array(common, pa.float64()), pa.array(answer, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "common", "answer"])

        return docs.select("doc_id", "text").mapInArrow(run, schema)

    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    parts = [found_by(finder) for finder in finders(docs, benchmark)]
    return reduce(DataFrame.unionByName, parts) if parts else docs.sparkSession.createDataFrame([], schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; each is judged where it lies, without a join."""

    def keeping(finder: Finder | Phrases) -> Iterator:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, *_ in finder.find(batch.column(batch.schema.get_field_index("text")))]] = False
                yield batch.filter(pa.array(clean))

        return run

    for finder in finders(docs, benchmark):
        docs = docs.mapInArrow(keeping(finder), docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, over all documents."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return leaks(documents(spark, data_dir, "doc_id", "text"), benchmark)
