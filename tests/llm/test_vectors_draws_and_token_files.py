"""Hard negatives, resampling and token files against plain restatements, odd rows included."""

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from logfold.llm import hard_negatives, resampling, token_files
from texts import ODD, documents, prose


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>").withColumns(
        {"score": F.lit("x"), "anchor": F.lit(1), "copy": F.lit(None)}
    )


def plain_hard_negatives(rows, is_anchor):
    whole = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, label, v in rows}
    found = []
    for i, label, v in whole:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in whole if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            found += [(i, j, n + 1, k, -p, -s) for n, (s, k, _) in enumerate(fit)]
    return sorted(found)


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    r = random.Random(5)
    centres = [[r.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, r.randrange(3), [c + r.gauss(0, 0.4) for c in r.choice(centres)]) for i in range(400)]
    # A third of the rows have one vector; some are stored twice.
    rows = [(i, label, centres[0] if i % 3 == 0 else v) for i, label, v in rows] + rows[:20:3]
    odd = [(None, 1, [1.0] * 6), (900, None, [1.0] * 6), (901, 1, None), (902, 1, [None] * 6), (903, 1, [float("nan")] * 6), (904, 1, [float("inf")] * 6)]
    for name, value in (("LISTED", 64), ("STEP", 8), ("MEMBERS", 7), ("SAMPLE", 100_000)):
        monkeypatch.setattr(hard_negatives, name, value)
    got = hard_negatives.hard_negatives(vectors(spark, rows + odd), F.col("vec_id") % 4 == 0)
    assert sorted(map(tuple, got.collect())) == plain_hard_negatives(rows, lambda i: i % 4 == 0)
    assert hard_negatives.hard_negatives(vectors(spark, odd), F.lit(True)).collect() == []


def test_walks_stop_early_without_missing_a_candidate():
    r = np.random.default_rng(3)
    members = r.normal(0, 0.1, (5, 8)) + 1
    listed = np.concatenate([r.normal(0, 0.1, (60, 8)) + 1, r.normal(0, 1, (5000, 8)) - 1])
    arrays = lambda v, **more: {"vector": _lists(v), "vec_id": _flat(range(len(v))), "label": _flat([1] * len(v)), **more}
    anchors = arrays(np.round(members * 256), least=_lists(np.full((5, 1), -np.inf)), most=_lists(np.full((5, 1), np.inf)))
    whole = np.round(listed * 256)
    member, _, candidate, score = hard_negatives.walk(anchors, arrays(whole), True, 3)
    assert candidate.max() < 60
    for m in range(5):
        scores = np.round(members[m] * 256) @ whole.T
        scores[m] = -np.inf  # it has the member's own id
        assert sorted(score[member == m]) == sorted(scores)[-3:]


def _lists(values):
    return pa.array(values.tolist())


def _flat(values):
    return pa.array(list(values))


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_runs(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_draw_matches_a_full_sort(spark):
    texts = [*ODD, *(prose(i, 15 + i % 30, "fi").upper() if i % 4 else "Ärger! " + prose(i, 30) for i in range(300))]
    target = [prose(i, 40) for i in range(20)] + [None]
    counts = [np.zeros(10_000), np.zeros(10_000)]
    for collection, into in ((texts, counts[0]), (target, counts[1])):
        for text in collection:
            for run in plain_runs(text)[1]:
                into[zlib.crc32(run.encode()) % 10_000] += 1
    source, wanted = counts
    gain = [math.floor(1000 * math.log((t + 1) * (source.sum() + 1e4) / ((s + 1) * (wanted.sum() + 1e4)))) for s, t in zip(source, wanted)]
    rows = []
    for i, text in enumerate(texts):
        words, runs = plain_runs(text)
        weight = sum(gain[zlib.crc32(run.encode()) % 10_000] for run in runs)
        share = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append([i, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None, len(words)])
    able = sorted((row for row in rows if row[-1] >= 20), key=lambda row: (-row[3], row[0]))
    for place, row in enumerate(able[: 20 * len(able) // 100], 1):
        row[4] = place
    docs = documents(spark, texts, rank=1, score="x", row=2, n_words=3)
    likes = documents(spark, target)
    drawn = resampling.draw(docs, likes, percent=20)
    assert sorted(map(tuple, drawn.collect())) == sorted(tuple(row[:5]) for row in rows)
    kept = resampling.resampled(docs, likes, percent=20)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {row[0] for row in rows if row[4]}
    assert resampling.draw(docs.where("false"), likes).collect() == []


def test_repeated_and_null_ids_are_drawn_apart(spark):
    text = prose(1, 25)
    docs = spark.createDataFrame([(None, text)] * 30 + [(7, text)] * 30, "doc_id int, text string")
    ranks = [row["rank"] for row in resampling.draw(docs, docs, percent=50).collect()]
    assert len(ranks) == 60 and sorted(r for r in ranks if r) == list(range(1, 31))


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_files_give_back_every_id(spark, scratch, tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_DOCS", 7)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = [*ODD, "'S o'Clock,it's　½ é", "a<|endoftext|>b ́x", *(prose(i, i) for i in range(1, 60))]
    docs = documents(spark, texts, start=1, ids=2, block=3).repartition(5)
    token_files.write_token_files(docs, f"{scratch}/files", tokenizer_file)
    start, want = 0, []
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((i, start, ids))
        start += len(ids)
    read = lambda *ids: sorted(
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in token_files.read_token_files(spark, f"{scratch}/files", *ids).collect()
    )
    assert read() == want
    assert read([3, 40, 999]) == [want[3], want[40]]
    assert read([]) == []


def test_token_files_of_few_rows_and_of_none(spark, scratch, tokenizer_file):
    docs = spark.createDataFrame([(None, "a b"), ("x", None), ("x", "c")], "doc_id string, text string")
    for name, rows in (("three", docs), ("none", docs.where("false"))):
        token_files.write_token_files(rows, f"{scratch}/{name}", tokenizer_file)
    found = token_files.read_token_files(spark, f"{scratch}/three").collect()
    assert [row.doc_id for row in sorted(found, key=lambda row: row.start)] == [None, "x", "x"]
    assert token_files.read_token_files(spark, f"{scratch}/none").collect() == []


def test_encoder_remembers_common_words_and_forgets_rare_ones(tokenizer_file, monkeypatch):
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read(), most_pieces=40)
    learned, learn = [], encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda pieces: (learned.extend(pieces), learn(pieces)))
    for n in range(100):
        text = f"common words, rare{n} other{n}."
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == want
        assert len(encoder.known) + len(encoder.older) < 60
    assert learned.count("common") == learned.count("words") == 1


def test_encoder_learns_a_word_once_for_all_its_capitals(tokenizer_file, monkeypatch):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    text = "Word word, WORD.\nwOrd Élan élan don't İs T̈ ẗ x1 Ab-ab AKIA, <|ENDOFTEXT|>"
    for normalizer in (tokenizer.normalizer, normalizers.NFC()):
        tokenizer.normalizer = normalizer
        encoder = token_files.Encoder(tokenizer.to_str())
        learned, learn = [], encoder._learn
        monkeypatch.setattr(encoder, "_learn", lambda pieces: (learned.extend(pieces), learn(pieces)))
        found = encoder.encode([text, "", text.upper()])
        want = [tokenizer.encode(t, add_special_tokens=False).ids for t in (text, "", text.upper())]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == want
        words = sorted(piece for piece in learned if piece.lower() == "word")
        assert words == (["word"] if encoder.lowers else ["WORD", "Word", "wOrd", "word"])
