"""Personal data and the words that give it away.

Addresses, cards and phone numbers are found by their form. Names may still reveal whose
they were. Over the whole collection, the documents that a name shares with such an entity
say how much doubt the name leaves about the entity, and how much it tells. Names that
leave about one bit of doubt are removed wherever they stand, also in documents without
the entity; names that leave up to two are generalised.

A name is a word of two letters or more that starts with a capital where ordinary words do
not. Scripts without capitals and names in lower case are not covered, and languages that
write nouns with capitals lose rare nouns that stand with an entity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.spans import SPAN, SPANS_DDL, count_of, written
from logfold.llm.tables import documents, stored

KINDS = ("email", "ip", "card", "phone", "removed", "generalised")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]")
TERM = re.compile(r"\b[^\W\d_]{2,}\b")
HIDDEN = "\0"
AFTER = re.compile(r"[\s,:;(<\[]{1,4}([^\W\d_]|\0)")

# Bits of doubt that a removed and a generalised name leave at most, and bits that either tells at least.
REMOVE_DOUBT = 1.2
GENERALISE_DOUBT = 2.0
LEAST_TOLD = 3.0
# Documents without a finding that are assumed beside those counted, so that rare names are judged with care.
SMOOTHING = 0.1
FLUSH_TERMS = 200_000


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of an address around each @, found from the @ so that long words cost no rescans."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            last = match.end()
            yield start, last
        at = text.find("@", last if match else at + 1)


def _luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def personal_data(text: str) -> list[tuple[int, int, int, str]]:
    """Spans of email and IP addresses, payment cards and phone numbers in ``text``."""
    found = [(s, 0, e, "email") for s, e in _emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end(), "ip"))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = "".join(DIGITS.findall(m[0]))
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end(), "card"))
    for m in PHONE.finditer(text):
        if 9 <= len(DIGITS.findall(m[0])) <= 15:
            found.append((m.start(), 3, m.end(), "phone"))
    return found


def _hidden(text: str, spans: list[tuple[int, int, int, str]]) -> str:
    """``text`` with ``HIDDEN`` in place of every character of ``spans``."""
    pieces, at = [], 0
    for start, _, end, _ in sorted(spans):
        if end > at:
            start = max(start, at)
            pieces += [text[at:start], HIDDEN * (end - start)]
            at = end
    return "".join([*pieces, text[at:]])


def _stands_as_name(text: str, start: int, end: int) -> bool:
    """Whether a capital at ``start`` is that of a name: within a sentence, or before a name or an entity."""
    if start > 1 and text[start - 1] == " " and (text[start - 2].isalnum() or text[start - 2] in ",;(&"):
        return True
    after = AFTER.match(text, end)
    return after is not None and (after[1] == HIDDEN or after[1].isupper())


def capitalised(text: str, spans: list[tuple[int, int, int, str]]) -> Iterator[dict]:
    """Words with a capital outside ``spans``; ``named`` are names in a text that has spans."""
    text = _hidden(text, spans)
    for m in TERM.finditer(text):
        if m[0][0].isupper():
            named = bool(spans) and _stands_as_name(text, m.start(), m.end())
            yield {"term": m[0].lower(), "start": m.start(), "end": m.end(), "named": named}


_WORD = pa.struct([("term", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("named", pa.bool_())])
_WORDS_DDL = "array<struct<term:string,start:int,end:int,named:boolean>>"


def _entities(text: str, spans: list[tuple[int, int, int, str]]) -> list[int]:
    return list({xxhash.xxh64_intdigest(f"{kind}:{text[s:e].lower()}") - (1 << 63) for s, _, e, kind in spans})


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        found = [personal_data(t) for t in texts]
        entities = pa.array([_entities(t, spans) for t, spans in zip(texts, found)], pa.list_(pa.int64()))
        words = pa.array([list(capitalised(t, spans)) for t, spans in zip(texts, found)], pa.list_(_WORD))
        known = pa.array([[dict(zip(SPAN.names, s)) for s in spans] for spans in found], pa.list_(SPAN))
        columns = [batch.column(0), known, entities, words]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "known", "entities", "words"])


def _term_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per term, summed within a task as far as memory is sure to hold."""

    def packed(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["term", "documents"]
        )

    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update(set(TERM.findall((text or "").lower())))
            if len(counts) > FLUSH_TERMS:
                yield packed(counts)
                counts = Counter()
    yield packed(counts)


def disclosing_terms(docs: DataFrame, scan: DataFrame) -> DataFrame:
    """(``term``, ``kind``) for names that reveal an entity with which they share documents.

    Entities found in exactly the same documents are judged as one, because a name tells the
    same about each of them; a long list of addresses is one entity. Names in too many
    documents to reveal an entity are left out before pairs are formed.
    """
    total = float(scan.count())
    held = scan.select("row", F.explode("entities").alias("entity"))
    places = [F.bit_xor(F.xxhash64("row", F.lit(seed))).alias(f"places{seed}") for seed in (0, 1)]
    entities = (
        held.groupBy("entity")
        .agg(F.count("*").alias("of_entity"), *places)
        .where(F.col("of_entity") * 2**LEAST_TOLD <= total)
    )
    held = held.join(entities, "entity").select("row", "of_entity", "places0", "places1").distinct()
    terms = (
        docs.select("text")
        .mapInArrow(_term_documents, "term string, documents bigint")
        .groupBy("term")
        .agg(F.sum("documents").alias("of_term"))
    )
    names = scan.where(F.size("entities") > 0).select("row", F.explode("words").alias("w")).where("w.named")
    names = names.select("row", "w.term").distinct().join(terms, "term")
    rare_enough = F.col("of_term") < F.col("of_entity") * 2**GENERALISE_DOUBT
    pairs = (
        names.alias("n")
        .join(held.alias("h"), (F.col("n.row") == F.col("h.row")) & rare_enough)
        .groupBy("term", "of_term", "of_entity", "places0", "places1")
        .agg(F.count("*").alias("both"))
    )
    chance = F.col("of_entity") / F.lit(total)
    seen = (F.col("both") + SMOOTHING * chance) / (F.col("of_term") + SMOOTHING)
    return (
        pairs.select("term", (-F.log2(seen)).alias("doubt"), F.log2(seen / chance).alias("told"))
        .where((F.col("doubt") < GENERALISE_DOUBT) & (F.col("told") >= LEAST_TOLD))
        .groupBy("term")
        .agg(F.when(F.min("doubt") <= REMOVE_DOUBT, "removed").otherwise("generalised").alias("kind"))
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``known`` spans by form, and ``found`` with disclosing names.

    Null and empty texts have none. Every row is a document of its own, also where ids are
    null or shared; other columns play no part.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    scan = docs.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id {kind}, known {SPANS_DDL}, entities array<bigint>, words {_WORDS_DDL}"
    )
    scan = stored(scan.withColumn("row", F.monotonically_increasing_id()), "disclosure")
    rank = F.when(F.col("kind") == "removed", 4).otherwise(5)
    added = (
        scan.select("row", F.explode("words").alias("w"))
        .select("row", "w.term", "w.start", "w.end")
        .join(disclosing_terms(docs, scan), "term")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind")).alias("added"))
    )
    found = F.concat("known", F.coalesce("added", F.slice("known", 1, 0)))
    return scan.join(added, "row", "left").select("doc_id", "known", found.alias("found"))


def sanitised(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``text``) with personal data replaced by its kind, words removed or cut to their first letter.

    Every row is edited by what was found in itself, also where ids are null or shared.
    """
    own = stored(docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", "text"), "disclosure")
    found = find_personal_data(own.select(F.col("_row").alias("doc_id"), "text"))
    rows = own.join(found.select(F.col("doc_id").alias("_row"), "found"), "_row")
    step = F.aggregate(
        F.reverse(F.sort_array("found")),
        F.struct(F.col("text").alias("text"), (F.length("text") + 1).alias("left")),
        lambda done, s: F.when(
            s["end"] < done["left"],
            F.struct(
                F.concat(
                    F.substring(done["text"], F.lit(1), s["start"]),
                    F.when(s["kind"] == "removed", "")
                    .when(s["kind"] == "generalised", F.concat(F.substring(done["text"], s["start"] + 1, F.lit(1)), F.lit("…")))
                    .otherwise(F.concat(F.lit("["), s["kind"], F.lit("]"))),
                    F.substr(done["text"], s["end"] + 1),
                ).alias("text"),
                (s["start"] + 1).alias("left"),
            ),
        ).otherwise(done),
    )
    return rows.select("doc_id", step["text"].alias("text"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of personal data, and of words that disclose it, in every document."""
    found = find_personal_data(documents(spark, data_dir, "doc_id", "text"))
    return found.select(
        "doc_id",
        *[count_of(F.col("known"), kind).alias(f"n_{kind}") for kind in KINDS[:4]],
        F.sha2(written(F.col("known")), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )
