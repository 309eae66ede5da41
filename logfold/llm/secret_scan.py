"""Secrets in text: known notations, and strings that pass a battery of randomness tests.

Long tokens are tested for a uniform alphabet, for runs and for serial correlation in the
encoding they seem to use. Ordinary long words fail these tests, more clearly the longer
they are. Per encoding and length, the share of ordinary tokens among those that pass is
estimated over the whole collection, and where it is high the tests are made stricter.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.spans import SPAN, SPANS_DDL, count_of, mapped_text, masked, written
from logfold.llm.tables import documents, stored

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")

ALPHABETS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "lower36": string.digits + string.ascii_lowercase,
    "upper36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_letters,
    "base64": string.digits + string.ascii_letters + "+/-_",
}
MARKS = (0.0, 0.01, *(i / 20 for i in range(1, 20)))
MAX_FALSE_SHARE = 0.05
ENOUGH = 200
SURE = 2.0


def known_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """Spans of assignments, access keys and long hexadecimal strings."""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in HEX.finditer(text)]
    return found


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(token: str) -> tuple[str, float] | None:
    """The encoding that ``token`` seems to use, and its chance to look less random if it were random.

    None for plain numbers, which identify things more often than they guard them.
    """
    if token.isdigit():
        return None
    used = set(token)
    name = next(n for n, alphabet in ALPHABETS.items() if used <= set(alphabet))
    alphabet = ALPHABETS[name]
    codes, n, k = [alphabet.index(c) for c in token], len(token), len(alphabet)
    chi2 = sum(token.count(c) ** 2 for c in used) * k / n - n
    free = k - 1
    z = ((chi2 / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free)) if chi2 > 0 else -9.0
    uniform = math.erfc(z / math.sqrt(2)) / 2
    high = [2 * c >= k for c in codes]
    a = sum(high)
    b = n - a
    if not a or not b:
        runs = 0.0
    else:
        mean = 2 * a * b / n + 1
        spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        runs = _two_sided((1 + sum(x != y for x, y in zip(high, high[1:])) - mean) / spread)
    mid = sum(codes) / n
    off = [c - mid for c in codes]
    serial = _two_sided(sum(x * y for x, y in zip(off, off[1:])) / (sum(x * x for x in off) or 1) * math.sqrt(n))
    half = -sum(math.log(max(p, 1e-300)) for p in (uniform, runs, serial))
    return name, math.exp(-half) * (1 + half + half * half / 2)


def candidates(text: str) -> Iterator[tuple[int, int, str, float]]:
    """(start, end, class, p) of the long tokens in ``text``; a class is an encoding and a length range."""
    if len(text) >= 20:
        for m in TOKEN.finditer(text):
            if tested := randomness(m[0]):
                yield m.start(), m.end(), f"{tested[0]}:{int(2 * math.log2(len(m[0])))}", tested[1]


def _apart(start: int, end: int, known: list[tuple[int, int, int, str]]) -> bool:
    return all(end <= s or start >= e for s, _, e, _ in known)


_TESTED = pa.struct([("span", SPAN), ("class", pa.string()), ("p", pa.float64()), ("token", pa.string())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known, tested = [], []
        for text in batch.column(1).to_pylist():
            text = text or ""
            known.append(spans := known_secrets(text))
            tested.append(
                [
                    {"span": dict(zip(SPAN.names, (s, 3, e, "random"))), "class": c, "p": p, "token": text[s:e]}
                    for s, e, c, p in candidates(text)
                    if _apart(s, e, spans)
                ]
            )
        known = [[dict(zip(SPAN.names, s)) for s in spans] for spans in known]
        columns = [batch.column(0), pa.array(known, pa.list_(SPAN)), pa.array(tested, pa.list_(_TESTED))]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "known", "tested"])


def scanned(docs: DataFrame) -> DataFrame:
    """Known secrets and tested tokens of each document (``doc_id``, ``text``)."""
    tested = "array<struct<span:struct<start:int,rank:int,end:int,kind:string>,class:string,p:double,token:string>>"
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id {kind}, known {SPANS_DDL}, tested {tested}"
    )


def _marks(counts: dict[str, list[int]]) -> dict[str, float]:
    """The pass mark of each class from its numbers of tokens from each of ``MARKS`` to the next."""
    marks = {}
    for name in counts:
        encoding, length = name.split(":")
        near = sorted((abs(int(c.split(":")[1]) - int(length)), c) for c in counts if c.split(":")[0] == encoding)
        pool, last = [0] * len(MARKS), 0
        for distance, other in near:
            if distance > last and sum(pool) >= ENOUGH:
                break
            pool, last = [x + y for x, y in zip(pool, counts[other])], distance
        random = 2 * sum(n for mark, n in zip(MARKS, pool) if mark >= 0.5)
        for i, mark in enumerate(MARKS):
            above = sum(pool[i:])
            doubt = SURE * math.sqrt(above) if mark else 0 if above >= ENOUGH else -math.inf
            if above - random * (1 - mark) <= MAX_FALSE_SHARE * above + doubt:
                marks[name] = mark
                break
    return marks


def pass_marks(scan: DataFrame) -> dict[str, float]:
    """Per class of tokens, the least p at which a token counts as random.

    Random tokens spread evenly over p, ordinary ones gather at 0. Any token from the
    lowest of ``MARKS`` above 0 on therefore counts as random, unless there is evidence
    against its class: twice the tokens in the upper half estimates the random ones, and what else
    lies above a mark is ordinary. The mark is the lowest above which ordinary tokens are
    not surely more than ``MAX_FALSE_SHARE``; it is 0 only where many tokens show that
    hardly any is ordinary. Classes of few tokens are judged together
    with the nearest lengths of their encoding, so a lone key passes like one of many.
    Copies of a token count once. There are a few classes per encoding, at any data size.
    """
    place = sum(((F.col("t.p") >= mark).cast("int") for mark in MARKS[1:]), F.lit(0))
    tokens = scan.select(F.explode("tested").alias("t")).select("t.class", "t.token", place.alias("place"))
    counts: dict[str, list[int]] = defaultdict(lambda: [0] * len(MARKS))
    for row in tokens.distinct().groupBy("class", "place").count().collect():
        counts[row["class"]][row["place"]] = row["count"]
    return _marks(counts)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document: ``known`` and ``found`` spans of secrets (``found`` includes ``known``).

    Null and empty texts have none. Repeated rows get equal results; columns other than
    ``doc_id`` and ``text`` play no part.
    """
    scan = stored(scanned(docs), "secrets")
    marks = pass_marks(scan)
    named = F.create_map(*[F.lit(x) for pair in marks.items() for x in pair]) if marks else None
    random = F.filter("tested", lambda t: t["p"] >= F.try_element_at(named, t["class"])) if marks else F.slice("tested", 1, 0)
    return scan.select("doc_id", "known", F.concat("known", F.transform(random, lambda t: t["span"])).alias("found"))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a label such as ``[hex]``; all rows and columns stay."""
    marks = pass_marks(stored(scanned(docs), "secrets"))

    def edit(text: str) -> str:
        known = known_secrets(text)
        random = [(s, e, "[random]") for s, e, c, p in candidates(text) if p >= marks.get(c, 2) and _apart(s, e, known)]
        return masked(text, [(s, e, f"[{kind}]") for s, _, e, kind in known] + random)

    return docs.mapInArrow(mapped_text("text", edit), docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of secrets in every document."""
    found = find_secrets(documents(spark, data_dir, "doc_id", "text"))
    return found.select(
        "doc_id",
        *[count_of(F.col("known"), kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(written(F.col("known")), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )
