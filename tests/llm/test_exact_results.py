"""Operators against plain restatements of what they compute, on small made-up texts."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash

from logfold.llm import (
    cross_entropy, decontamination, disclosure, language_id, mixing, quality_model, quality_rules, secret_scan, simhash, suffix_dedup,
)
from logfold.llm.components import components
from texts import documents, prose


def _joined(seed, pieces, most, n):
    r = random.Random(seed)
    return ["".join(r.choice(pieces) for _ in range(r.randrange(most))) for _ in range(n)]


def test_addresses_match_the_plain_pattern():
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for text in _joined(1, ["a", "b@", "@", ".", "_c", "-", "é", "a.b", " "], 14, 20_000):
        found = [(s, e) for s, _, e, kind in disclosure.personal_data(text) if kind == "email"]
        assert found == [m.span() for m in plain.finditer(text)], text


def test_personal_data_and_secrets_made_up_for_the_test():
    text = "call +1 (202) 555-0147, 10.0.0.256 or 10.0.0.25, card 4111 1111 1111 1111"
    assert [(k, text[s:e]) for s, _, e, k in disclosure.personal_data(text)] == [
        ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0147")
    ]
    text = 'Token: "abc123" secret=abc AKIA' + "A1" * 8 + " " + "0af3" * 6
    assert [k for *_, k in secret_scan.known_secrets(text)] == ["assign", "access", "hex"]


def test_random_tokens_look_more_random_than_words():
    r = random.Random(3)
    random_ones = ["".join(r.choice(secret_scan.ALPHABETS["base62"]) for _ in range(40)) for _ in range(200)]
    words = ["nonsenseandtennessee" * 2, "a1" * 20, "aaaaaaaaaabbbbbbbbbbcccccccccc"]
    assert np.median([secret_scan.randomness(t)[1] for t in random_ones]) > 0.2
    assert max(secret_scan.randomness(t)[1] for t in words) < 0.01


def test_repeated_words_are_those_in_repeated_windows(spark):
    texts = [" ".join(random.Random(i).choice("abc") for _ in range(40)) + "\nx\n x\nx" for i in range(60)]

    def repeated(words):
        places = defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i : i + 8])].append(i)
        return len({j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 8)})

    for row in quality_rules.clean_lines(documents(spark, texts)).collect():
        assert row.n_repeat_words == repeated(texts[row.doc_id].split())
        assert (row.n_words, row.n_dup_lines) == (43, 1)


def test_targets_are_reshared_until_none_is_above(spark):
    sizes = {"a": 10, "b": 400, "c": 5, "d": 1, None: 84}
    rows = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
    got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    names = ["a", "b", "c", "d", None]
    weight = dict(zip(names, [5, 2, 1, 5, 2]))
    full = {}
    while True:
        level = (500 - sum(full.values())) / sum(weight[n] for n in names if n not in full)
        above = {n: 3.0 * sizes[n] for n in names if n not in full and level * weight[n] > 3 * sizes[n]}
        if not above:
            break
        full |= above
    assert all(abs(got[n] - full.get(n, level * weight[n])) < 1e-6 for n in names)


def test_components_match_a_plain_search(spark):
    r = random.Random(5)
    pairs = [(r.randrange(200), r.randrange(200)) for _ in range(150)] + [(i, i + 1) for i in range(300, 340)]
    root = {x: x for pair in pairs for x in pair}
    for _ in root:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    got = {row.node: row.root for row in components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    assert all(got.get(node, node) == least for node, least in root.items())


def test_links_reach_all_within_two_bits(spark):
    r = random.Random(6)
    centre = r.getrandbits(64)
    crowd = {centre ^ sum(1 << b for b in r.sample(range(64), r.randrange(4))) for _ in range(150)}
    values = [v - (1 << 64) if v >> 63 else v for v in crowd | {r.getrandbits(64) for _ in range(100)}]
    found = simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"))
    got = {r.node: r.root for r in components(found).collect()}
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2
    least = {v: v for v in values}
    for _ in range(8):
        for a in values:
            least[a] = min(least[b] for b in values if near(a, b))
    assert {v: got.get(v, v) for v in values} == least


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "Made up words FOR one text é".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).replace("M", "m").replace("FOR", "for"), 42) for i in range(5)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 5)
    assert simhash.fingerprint("  Made up\twords FOR one\n text é ") == expected


def test_removed_bytes_are_those_of_earlier_passages(spark):
    r = random.Random(7)
    stock = [prose(i, 15) for i in range(6)]
    texts = ["".join(r.choice(stock)[r.randrange(9) : r.randrange(60, 90)] for _ in range(r.randrange(5))) for _ in range(60)]
    texts += ["ab" * 80, "ab" * 90]
    got = {row.doc_id: row for row in suffix_dedup.remove_repeats(documents(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = text.encode()
        windows = [data[a : a + 50] for a in range(len(data) - 49)]
        gone = {b for a, w in enumerate(windows) if w in seen for b in range(a, a + 50)}
        seen.update(windows)
        assert bytes(got[i].kept) == bytes(x for b, x in enumerate(data) if b not in gone)
        assert got[i].n_spans == sum(b - 1 not in gone for b in gone)


def test_languages_and_quality_are_learned(spark):
    rows = [(i, prose(i, 40, "en" if i % 2 else "fi"), "en" if i % 2 else "fi") for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = language_id.identify(docs.where("doc_id >= 160"), docs.where("doc_id < 160").withColumnRenamed("doc_id", "order").select("text", "lang", "order"))
    assert all(r.lang_pred == ("en" if r.doc_id % 2 else "fi") for r in found.collect())
    texts = [prose(i, 50) if i % 2 else " ".join(["buy now!!"] * 30) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id bigint, quality int")
    scores = quality_model.score_quality(documents(spark, texts), labels).where("doc_id >= 120").collect()
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in scores)


def test_packed_counts_come_back_unchanged():
    counts = np.random.default_rng(3).poisson(0.3, 2048)
    counts[[0, 7]] = 1 << 40, 255
    assert (cross_entropy.unpacked(cross_entropy.packed(counts)) == counts).all()


def test_losses_are_those_of_plain_bigram_counts_of_all_other_texts(spark, monkeypatch):
    monkeypatch.setattr(cross_entropy, "PART_BYTES", 20_000)
    r = random.Random(9)
    texts = [" ".join(f"w{int(r.paretovariate(0.3)) % 10**6}" for _ in range(r.randrange(400))) for _ in range(600)]
    target = set(range(0, 600, 3))

    def model(ids):
        pairs = [(a, b) for i in ids for a, b in zip(["", *texts[i].split()], texts[i].split())]
        return Counter(pairs), Counter(a for a, _ in pairs), Counter(b for _, b in pairs), len(pairs)

    models = model(target), model(range(600))
    distinct, size = len(models[1][2]), models[0][3]
    docs = documents(spark, texts)
    assert distinct > 2048
    for row in cross_entropy.cross_entropy_difference(docs, docs.where("doc_id % 3 = 0")).collect():
        words = texts[row.doc_id].split()
        own = model([row.doc_id])
        members = (row.doc_id in target, True)
        for (pairs, before, single, total), member, got in zip(models, members, (row.target_loss, row.background_loss)):
            scale, loss = size / (total - member * own[3]), 0.0
            for a, b in zip(["", *words], words):
                one = ((single[b] - member * own[2][b]) * scale + 1) / (size + distinct)
                seen, context = pairs[a, b] - member * own[0][a, b], before[a] - member * own[1][a]
                loss -= math.log2((seen * scale + 50 * one) / (context * scale + 50))
            assert abs(got - loss / max(len(words), 1)) < 1e-9


def test_rare_random_tokens_are_found_like_frequent_ones(spark):
    # The tokens are made up for the test.
    r = random.Random(11)
    token = lambda n: "".join(r.choice(secret_scan.ALPHABETS["base62"]) for _ in range(n))
    for t in [token(n) for n in (24, 34, 48, 68, 97) for _ in range(60)]:
        name, p = secret_scan.randomness(t)
        counts = [0] * len(secret_scan.MARKS)
        counts[sum(p >= mark for mark in secret_scan.MARKS) - 1] += 1
        assert secret_scan._marks({f"{name}:9": counts}) == {f"{name}:9": 0.01}
    weak = next(t for t in iter(lambda: token(40), None) if 0.1 < secret_scan.randomness(t)[1] < 0.4)
    row = secret_scan.find_secrets(documents(spark, [f"see {weak} here"])).first()
    assert [s.kind for s in row.found] == ["random"]


def test_ordinary_tokens_make_their_class_stricter():
    ordinary = [2, 8, *[10] * 19]
    ordinary[0] += 400
    ordinary[1] += 300
    ordinary[2] += 100
    marks = secret_scan._marks({"lower:9": ordinary, "lower:10": [1] + [0] * 20, "hex:9": [2, 8, *[10] * 19]})
    assert marks == {"lower:9": 0.1, "lower:10": 0.1, "hex:9": 0.0}


def test_short_items_are_found_at_every_place_and_with_replaced_words(spark):
    r = random.Random(12)
    word = lambda: "".join(r.choice("abcdefghij") for _ in range(6))
    items = [[word() for _ in range(n)] for n in (1, 3, 7, 8, 9, 10, 13, 18, 20, 40)]
    texts, expected = [], set()
    for k, item in enumerate(items):
        for place in range(9):
            changed = list(item)
            if len(item) >= 8:
                for i in r.sample(range(len(item) - 4), int(0.3 * len(item) + 1e-9) if place % 2 else 0):
                    changed[i] = word()
            expected.add((len(texts), k))
            texts.append(" ".join([word() for _ in range(40 + place)] + changed + [word() for _ in range(30)]))
    texts.append(" ".join([*items[2][:3], word(), *items[2][3:]]))
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id bigint, text string")
    found = decontamination.leaks(documents(spark, texts), benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in found} == expected
