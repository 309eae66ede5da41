"""Token ids of documents in compressed files that give single documents quickly.

Each document's ids are stored as unsigned 32-bit little-endian integers, compressed on
their own with a dictionary that all documents share, so short documents compress well
and one can be read without its neighbours. A folder holds three Parquet tables:

- ``dictionary``: the shared dictionary and its SHA-256 hash.
- ``blocks``: documents in ascending order of ``doc_id``, many to a row: their ids, the end
  of each one's compressed bytes, the bytes, and the hash of the dictionary they need.
- ``index``: per block, its range of ``doc_id`` and the number of token ids before it.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from logfold.llm.tables import documents, hash_share
from logfold.operators.ordered import plan_buckets, running_folds
from logfold.session import fresh_folder

END_ID = 1
BLOCK_DOCS = 256
BLOCK_BYTES = 1 << 20
# The dictionary is trained on the start of some documents, chosen by a hash of their ids.
SAMPLE_DOCS = 1000
SAMPLE_CHARS = 10_000
DICTIONARY_BYTES = 64 << 10
# Text of one task: each task encodes its distinct pieces anew, so it should hold many repeats.
TASK_BYTES = 128 << 20
# Pieces of text encoded in one call, and documents in one go.
TOGETHER = 1000
GROUP = 512
MARKS = ".,"


class Encoder:
    """Token ids of texts; each distinct piece between spaces is encoded once.

    About ``most_pieces`` are remembered. Those not met for longest are forgotten first, so
    common words are never encoded again.

    No token of the tokenizer may reach across a space or line feed, or from a letter into a
    full stop or comma after it.
    """

    def __init__(self, tokenizer: str, most_pieces: int = 800_000):
        self.tokenizer, self.most_pieces = Tokenizer.from_str(tokenizer), most_pieces
        self.known, self.older = {}, {}
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        # Where small letters stay as they are, words of them alone go straight to the model.
        cut = self.tokenizer.pre_tokenizer
        self.letters = self.tokenizer
        if self.lowers and cut is not None and cut.pre_tokenize_str("ab cd") == [("ab", (0, 2)), ("cd", (3, 5))]:
            self.letters = Tokenizer(self.tokenizer.model)
            self.letters.pre_tokenizer = pre_tokenizers.Split(" ", "removed")

    def encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        """The ids of each text as unsigned 32-bit little-endian integers.

        Arrow splits the texts and puts the ids together, so Python meets a piece once, not
        at each of its places.
        """
        texts = pa.array(texts, pa.string()) if isinstance(texts, list) else texts
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        places = split.flatten().dictionary_encode()
        pieces = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._meet(pieces)
        ids = pa.array([self.known[piece] for piece in pieces], pa.large_binary()).take(places.indices)
        ends = np.append(0, np.cumsum(pc.binary_length(ids)))[split.offsets].tolist()
        content = memoryview(ids.buffers()[2] or b"")
        return [bytes(content[a:b]) for a, b in zip(ends, ends[1:])]

    def _meet(self, pieces: list[str]) -> None:
        """See to it that the ids of all ``pieces`` are known."""
        if len(self.known) > self.most_pieces // 2:
            self.known, self.older = {}, self.known
        new = self._unknown(set(pieces))
        # Most words at the end of a sentence or clause are known without the mark.
        marked = [piece for piece in new if piece[-1:] in MARKS and piece[-2:-1].lower().isalpha()]
        new = self._unknown(new.difference(marked).union(MARKS, (piece[:-1] for piece in marked)))
        # So are most capitalised words, where the tokenizer ignores capitals.
        cased = [piece for piece in new if self.lowers and piece.isascii() and piece.isalpha() and not piece.islower()]
        new = self._unknown(new.difference(cased).union(piece.lower() for piece in cased))
        small = [piece for piece in new if _small_letters(piece)]
        for part in (small, list(new.difference(small))):
            for at in range(0, len(part), TOGETHER):
                self._learn(part[at : at + TOGETHER])
        self.known.update((piece, self.known[piece.lower()]) for piece in cased)
        self.known.update((piece, self.known[piece[:-1]] + self.known[piece[-1]]) for piece in marked)

    def _unknown(self, pieces: set[str]) -> set[str]:
        """The new ones of ``pieces``; those met long ago are taken over."""
        pieces = pieces.difference(self.known)
        met = self.older.keys() & pieces
        self.known.update((piece, self.older[piece]) for piece in met)
        return pieces - met

    def _learn(self, pieces: list[str]) -> None:
        tokenizer = self.letters if _small_letters("".join(pieces)) else self.tokenizer
        found = tokenizer.encode(" ".join(pieces), add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        starts = np.cumsum([0, *(len(piece) + 1 for piece in pieces)])
        cuts = (4 * np.searchsorted([start for start, _ in found.offsets], starts)).tolist()
        self.known.update((piece, ids[a:b]) for piece, a, b in zip(pieces, cuts, cuts[1:]))


def _small_letters(text: str) -> bool:
    return text.isascii() and text.isalpha() and text.islower()


@contextmanager
def text_batches(spark: SparkSession, most_bytes: str) -> Iterator[None]:
    """Hand rows to Python in batches of at most so many bytes, to leave its memory to known pieces."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, most_bytes)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A compression dictionary for ids of texts like those of ``docs``.

    It is learned from the first ``SAMPLE_CHARS`` characters of about ``SAMPLE_DOCS``
    documents, never more than twice as many. Too small a sample is a dictionary itself.
    """
    share = SAMPLE_DOCS / max(1, docs.count())
    chosen = docs.where((F.col("text") != "") & (hash_share(F.col("doc_id"), F.col("text")) < share)).limit(2 * SAMPLE_DOCS)
    samples = Encoder(tokenizer).encode([row[0] for row in chosen.select(F.substring("text", 1, SAMPLE_CHARS)).collect()])
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Write the token ids of each row of ``docs`` (``doc_id``, ``text``), ``end_id`` last, to the new folder ``path``.

    Null and empty texts have the end id alone. Rows with a null ``doc_id`` come first;
    rows that share an id are all kept, in the order of a hash of their texts.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    dictionary = train_dictionary(docs, tokenizer)
    digest = hashlib.sha256(dictionary).hexdigest()
    end = np.array([end_id], "<u4").tobytes()
    kind = docs.schema["doc_id"].dataType.simpleString()

    def block(rows: list[tuple], arrow: pa.DataType) -> pa.RecordBatch:
        ids, counts, frames = zip(*rows)
        known = [i for i in ids if i is not None]
        row = {
            "first_id": pa.array([known[0] if known else None], arrow),
            "last_id": pa.array([known[-1] if known else None], arrow),
            "n_tokens": pa.array([sum(counts)], pa.int64()),
            "dictionary": pa.array([digest]),
            "doc_ids": pa.array([ids], pa.list_(arrow)),
            "ends": pa.array([np.cumsum([len(f) for f in frames])], pa.list_(pa.int64())),
            "frames": pa.array([b"".join(frames)]),
        }
        return pa.RecordBatch.from_pydict(row)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, rows, size = Encoder(tokenizer), [], 0
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            arrow = batch.column(0).type
            for at in range(0, batch.num_rows, GROUP):
                part = batch.slice(at, GROUP)
                texts = encoder.encode(part.column(1).fill_null(""))
                for doc_id, ids in zip(part.column(0).to_pylist(), texts):
                    frame = compressor.compress(ids + end)
                    rows.append((doc_id, len(ids) // 4 + 1, frame))
                    size += len(frame)
                    if len(rows) == BLOCK_DOCS or size >= BLOCK_BYTES:
                        yield block(rows, arrow)
                        rows, size = [], 0
        if rows:
            yield block(rows, arrow)

    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(size / TASK_BYTES))
    order = [F.col("doc_id"), F.xxhash64("text")]
    packed = (
        docs.select("doc_id", "text").repartitionByRange(tasks, *order).sortWithinPartitions(*order)
        .mapInArrow(
            pack,
            f"first_id {kind}, last_id {kind}, n_tokens bigint, dictionary string, "
            f"doc_ids array<{kind}>, ends array<bigint>, frames binary",
        )
        # Task and place in the task: ascending as the documents are.
        .withColumn("block", F.monotonically_increasing_id())
    )
    with text_batches(spark, "4m"):
        packed.write.parquet(f"{path}/blocks")
    spark.createDataFrame([(digest, dictionary)], "sha256 string, content binary").write.parquet(f"{path}/dictionary")
    blocks = spark.read.parquet(f"{path}/blocks").select("block", "first_id", "last_id", "n_tokens")
    before = {"start": ("sum", F.col("n_tokens"))}
    index = running_folds(blocks, [], ["block"], plan_buckets(blocks, "block"), before, bucket_on="block", inclusive=False)
    index.select("block", "first_id", "last_id", "start").write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str, doc_ids: Iterable | None = None) -> DataFrame:
    """(``doc_id``, ``start``, ``ids``) of every document in ``path``, or of those with the given ``doc_ids``.

    ``start`` counts the token ids of all documents before it; ``ids`` are its own, as
    unsigned 32-bit little-endian integers. Of given documents, only their blocks are read
    and only their own bytes decompressed.
    """
    digest, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    blocks, index = spark.read.parquet(f"{path}/blocks"), spark.read.parquet(f"{path}/index")
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        ids = F.lit(sorted(wanted)) if wanted else F.array().cast(blocks.schema["doc_ids"].dataType)
        index = index.where(F.exists(ids, lambda i: i.between(F.col("first_id"), F.col("last_id"))))
        blocks = blocks.where(F.col("block").isin([row.block for row in index.select("block").collect()]))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for n in range(batch.num_rows):
                row = {name: batch.column(name)[n] for name in batch.schema.names}
                if row["dictionary"].as_py() != digest:
                    raise ValueError(f"a block needs the dictionary {row['dictionary']}, not {digest}")
                ends, frames, start = row["ends"].as_py(), memoryview(row["frames"].as_buffer()), row["start"].as_py()
                found, skipped = [], 0
                for doc_id, begin, end in zip(row["doc_ids"].as_py(), [0, *ends], ends):
                    size = zstandard.frame_content_size(frames[begin:end])
                    if wanted is None or doc_id in wanted:
                        found.append((doc_id, start + skipped, decompressor.decompress(frames[begin:end])))
                    skipped += size // 4
                if found:
                    ids, starts, contents = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, row["doc_ids"].type.value_type), pa.array(starts), pa.array(contents)],
                        names=["doc_id", "start", "ids"],
                    )

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    rows = blocks.join(index.select("block", "start"), "block")
    return rows.select("dictionary", "doc_ids", "ends", "frames", "start").mapInArrow(
        unpack, f"doc_id {kind}, start bigint, ids binary"
    )


def document_token_ids(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Place, number and checksum of every document's token ids, as read back from files.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    path = fresh_folder(spark, "token_files")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(documents(spark, data_dir, "doc_id", "text"), path, tokenizer_file)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
