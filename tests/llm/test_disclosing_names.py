"""Names that give away whose an address is, on texts and addresses made up for the test."""

import math
import random
from collections import defaultdict

from logfold.llm import disclosure
from texts import documents, prose


def test_names_go_beside_their_address_and_elsewhere(spark):
    texts = [prose(i) + " The weather in June was Fine, said Everyone." for i in range(40)]
    texts[3] += " Please ask Li Okonkwo, li@mail.example for the keys."
    texts[9] += " We met Okonkwo and Li at the lake."
    texts[12] += " Then june came, and everyone left."
    rows = {r.doc_id: r.text for r in disclosure.sanitised(documents(spark, texts)).collect()}
    assert rows[3] == texts[3].replace("Li Okonkwo, li@mail.example", " , [email]")
    assert rows[9] == texts[9].replace("Okonkwo and Li", " and ")
    assert all(rows[i] == texts[i] for i in range(40) if i not in (3, 9))


def test_names_in_parts_of_longer_tokens_do_not_count():
    text = "the AKIAX1Y key, or Ann_2, of Bo at a@b.example"
    found = list(disclosure.capitalised(text, disclosure.personal_data(text)))
    assert [(w["term"], w["named"]) for w in found] == [("bo", True)]


def test_disclosing_names_match_a_plain_count(spark):
    r = random.Random(4)
    names = [f"{a}{b}" for a in ("Ka", "Lo", "Mi", "Su", "Te") for b in ("rali", "tiko", "mo", "nesa", "vu", "bek", "dana", "fi", "gor", "hu")]
    mails = [f"{c}@mail.example" for c in "abcdefghijklmnop"]
    texts = []
    for i in range(120):
        words = ["we", "saw", *r.choices(names, k=r.choice((0, 1, 1, 2))), *(r.choices(mails, k=2) if i % 4 == 0 else []), "there"]
        texts.append(" ".join(words))
    texts += [texts[0]] * 3
    having, meets = defaultdict(set), set()
    for i, text in enumerate(texts):
        for word in set(text.split()):
            having[word].add(i)
    for mail in mails:
        for name in names:
            both = len(having[mail] & having[name])
            chance = len(having[mail]) / len(texts)
            if both and chance <= 1 / 8:
                seen = (both + 0.1 * chance) / (len(having[name]) + 0.1)
                if -math.log2(seen) < 2 and math.log2(seen / chance) >= 3:
                    meets.add((name, -math.log2(seen)))
    least = {name: min(d for n, d in meets if n == name) for name, _ in meets}
    expected = {
        (i, text.index(name), "removed" if doubt <= 1.2 else "generalised")
        for name, doubt in least.items()
        for i, text in enumerate(texts)
        if name in text
    }
    found = disclosure.find_personal_data(documents(spark, texts)).collect()
    got = [(row.doc_id, s.start, s.kind) for row in found for s in row.found if s.rank > 3]
    first = {(i, texts[i].index(texts[i][start:].split()[0]), kind) for i, start, kind in got}
    assert first == expected
    assert len(expected) > 0
