"""Small collections of made-up texts for the tests."""

import random

VOWELS = {"en": "eo", "fi": "aä"}


def prose(seed, words=60, lang="en"):
    """Made-up prose of ``words`` words in sentences."""
    r = random.Random(f"{lang}{seed}")
    text = [r.choice("bdklmnrst") + r.choice(VOWELS[lang]) + r.choice("lnrst") * r.randrange(2) + r.choice(VOWELS[lang]) for _ in range(words)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(text)) + "."


def documents(spark, texts, **columns):
    """Texts numbered from 0 as ``doc_id``, with constant extra columns."""
    from pyspark.sql import functions as F

    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    return df.withColumns({name: F.lit(value) for name, value in columns.items()})


ODD = [None, "", " \n\t ", "é", "a" * 200_000, "one two", "one two", prose(1), prose(1), "no end " * 3000, "😀 " * 30]
