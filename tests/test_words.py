"""Word counting: golden update sequences, tokenizer edge cases and laws."""

import os

import pytest
from pyspark.sql import functions as F

from logfold.plans import words

from logs import write_log


def lines_dir(spark, scratch, values):
    return write_log(spark, scratch, "line_log", [(i + 1, None, v) for i, v in enumerate(values)])


def test_updates_carry_across_lines(spark, scratch):
    d = lines_dir(spark, scratch, ["Rain rain, go", "", "go home Rain"])
    got = [tuple(r) for r in words.word_count_updates(spark, d).orderBy("seq", "pos").collect()]
    assert got == [
        (1, 0, "rain", 1), (1, 1, "rain,", 1), (1, 2, "go", 1),
        (2, 0, "", 1),
        (3, 0, "go", 2), (3, 1, "home", 1), (3, 2, "rain", 2),
    ]


def test_case_folding_gives_one_update_per_token(spark, scratch):
    d = lines_dir(spark, scratch, ["DATA data Data"])
    got = [(r.word, r["count"]) for r in words.word_count_updates(spark, d).orderBy("seq", "pos").collect()]
    assert got == [("data", 1), ("data", 2), ("data", 3)]


@pytest.mark.parametrize(
    "line, tokens",
    [
        ("a  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a b  ", ["a", "b"]),
        ("", [""]),
        ("  ", []),
        ("a\tb", ["a\tb"]),
        ("a\nb c", ["a\nb", "c"]),
        ("a b", ["a b"]),
        ("Hello, World!", ["hello,", "world!"]),
    ],
)
def test_split_on_single_spaces(spark, scratch, line, tokens):
    d = lines_dir(spark, scratch, [line])
    got = [r.word for r in words.line_tokens(spark, d).orderBy("pos").collect()]
    assert got == tokens


def test_null_lines_count_nothing(spark, scratch):
    d = lines_dir(spark, scratch, [None, "x"])
    assert [tuple(r) for r in words.word_count(spark, d).collect()] == [("x", 1)]
    assert [r.reason for r in words.rejected_lines(spark.read.parquet(f"{d}/line_log.parquet")).collect()] == [
        "null_value"
    ]


def test_unicode_default_case_mapping(spark, scratch):
    # Final sigma by context, dotted capital I, titlecase digraph, ligature; no normalization.
    samples = ["ΟΔΟΣ ΣΑΣ", "İstanbul", "ǅemal ﬁne", "Café CAFÉ", "ΆΣ"]
    d = lines_dir(spark, scratch, samples)
    got = sorted((r.word, r["count"]) for r in words.word_count(spark, d).collect())
    expected = {}
    for s in samples:
        for w in s.lower().split(" "):
            expected[w] = expected.get(w, 0) + 1
    assert got == sorted(expected.items())


def test_counts_sum_to_tokens_and_match_last_update(spark):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    table = {r.word: r["count"] for r in words.word_count(spark, d).collect()}
    updates = words.word_count_updates(spark, d).orderBy("seq", "pos").collect()
    assert sum(table.values()) == len(updates) == words.line_tokens(spark, d).count()
    last = {}
    for r in updates:
        assert r["count"] == last.get(r.word, 0) + 1
        last[r.word] = r["count"]
    assert last == table


def test_top_words_rank_ties_by_code_point(spark, scratch):
    d = lines_dir(spark, scratch, ["b a", "a b", "é c", "c é"])
    got = [tuple(r) for r in words.top_words(spark, d, n=3).collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 2)]


def test_export_is_eight_big_endian_bytes(spark, scratch):
    d = lines_dir(spark, scratch, ["x x x"])
    (row,) = words.export_word_counts(spark, d).collect()
    assert row.key == "x" and bytes(row.value) == (3).to_bytes(8, "big")


def test_upsert_equals_full_count_and_repeat_changes_nothing(spark, scratch):
    from logfold.operators import merge as store

    d = lines_dir(spark, scratch, ["a b", "b c", "c d d", "e"])
    path = store.new_store(spark, "test_word_store")
    lines = spark.read.parquet(f"{d}/line_log.parquet")
    store.create(words.word_table(words.tokens(lines.where("seq <= 2"))), path, through=2)
    assert words.merge_word_counts(spark, path, lines) == 4
    first = sorted(tuple(r) for r in store.read(spark, path).collect())
    assert words.merge_word_counts(spark, path, lines) == 0
    assert sorted(tuple(r) for r in store.read(spark, path).collect()) == first
    assert first == sorted(tuple(r) for r in words.word_count(spark, d).collect())


def test_merge_that_fails_half_way_changes_nothing(spark, scratch):
    from logfold.operators import merge as store

    d = lines_dir(spark, scratch, ["a b", "b c", "c d d", None])
    path = store.new_store(spark, "test_word_store_failure")
    lines = spark.read.parquet(f"{d}/line_log.parquet")
    store.create(words.word_table(words.tokens(lines.where("seq <= 1"))), path, through=1)
    assert store.rejected(spark, path) is None

    # One word makes its task fail while the merged rows are being written.
    lost = F.when(F.col("word") == "d", F.raise_error(F.lit("lost")).cast("bigint")).otherwise(F.lit(1))
    with pytest.raises(Exception, match="lost"):
        store.merge(
            spark, path, lines, ["word"], lambda new: words.word_table(words.tokens(new)),
            lambda old, new: [lost.alias("count")], rejects=words.rejected_lines,
        )
    assert sorted(map(tuple, store.read(spark, path).collect())) == [("a", 1), ("b", 1)]
    assert words.merge_word_counts(spark, path, lines) == 4
    assert sorted(map(tuple, store.read(spark, path).collect())) == [("a", 1), ("b", 2), ("c", 2), ("d", 2)]
    (reject,) = store.rejected(spark, path).collect()
    assert (reject.seq, reject.reason) == (4, "null_value")
