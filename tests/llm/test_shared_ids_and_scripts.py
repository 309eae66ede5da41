"""Rows without an id or with one that others have, and texts in scripts without spaces."""

from pyspark.sql import functions as F

from logfold.llm import cross_entropy, decontamination, disclosure, language_id, quality_rules, simhash
from texts import documents, prose


def test_near_duplicates_leave_one_row_of_each_text(spark):
    rows = [(None, prose(1)), (None, prose(2)), (5, prose(3)), (5, prose(4)), (5, prose(4)), (6, prose(3)), (None, prose(4)), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("unnamed", F.lit(1))
    left = simhash.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(map(repr, ((r.doc_id, r.text) for r in left.collect()))) == sorted(map(repr, rows[:4] + rows[7:]))


def test_each_row_is_sanitised_by_its_own_findings(spark):
    # The addresses are made up for the test.
    rows = [(None, "write to a@b.example"), (None, None), (3, "quite ordinary content"), (3, "c@d.example writes")]
    out = disclosure.sanitised(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(repr, map(tuple, out))) == sorted(
        map(repr, [(None, "write to [email]"), (None, None), (3, "quite ordinary content"), (3, "[email] writes")])
    )


def test_chinese_and_japanese_lines_are_kept(spark):
    wrapped = "这一行没有句号因为句子在下一行才结束"
    texts = ["\n".join(["今天天气很好。", "我们去公园散步！", wrapped] * 10), "\n".join(["昨日は雨でした。"] * 9)]
    rows = quality_rules.clean_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.cleaned for row in rows] == texts


def test_fractions_and_powers_are_no_letters(spark):
    known = documents(spark, [prose(i, 40, lang) for i in range(40) for lang in ("en", "fi")])
    known = known.selectExpr("doc_id AS `order`", "text", "if(doc_id % 2 = 0, 'en', 'fi') AS lang")
    rows = language_id.identify(documents(spark, ["½ ²", "12 _", None, prose(99, 40)]), known).orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "en"]


def test_item_ids_may_be_of_any_type(spark):
    docs = documents(spark, [prose(1) + " " + prose(2, 30), prose(3)])
    for kind in ("int", "string"):
        items = spark.createDataFrame([(prose(2, 30),)], "text string").withColumn("item_id", F.lit("4").cast(kind))
        assert [str(row.item_id) for row in decontamination.leaks(docs, items).collect()] == ["4"]


def test_targets_look_no_more_like_the_target_than_texts_of_their_kind(spark):
    texts = [prose(i, 80, "en" if i % 2 else "fi") for i in range(400)]
    docs = documents(spark, texts)
    found = cross_entropy.cross_entropy_difference(docs, docs.where("doc_id % 4 = 1")).collect()
    mean = lambda rest: sum(r.difference for r in found if r.doc_id % 4 == rest) / 100
    assert abs(mean(1) - mean(3)) < 0.05 and mean(1) < mean(0) - 0.5
