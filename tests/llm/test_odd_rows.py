"""Every operator takes null, empty, very long and repeated rows, clashing columns and empty tables."""

import pytest

from logfold.llm import (
    cross_entropy, decontamination, disclosure, language_id, mixing, quality_model, quality_rules, secret_scan, simhash, suffix_dedup,
)
from texts import ODD, documents, prose


def _labels(docs, column, value):
    from pyspark.sql import functions as F

    return docs.select("doc_id", F.lit(value).alias(column))


OPERATORS = {
    "quality rules": quality_rules.clean_lines,
    "secrets": secret_scan.find_secrets,
    "redaction": secret_scan.redacted,
    "personal data": disclosure.find_personal_data,
    "sanitising": disclosure.sanitised,
    "near-duplicates": simhash.near_duplicates,
    "repeats": suffix_dedup.remove_repeats,
    "quality model": lambda docs: quality_model.score_quality(docs, _labels(docs, "quality", 1)),
    "cross-entropy": lambda docs: cross_entropy.cross_entropy_difference(docs, docs.where("doc_id < 4")),
    "languages": lambda docs: language_id.identify(docs, docs.selectExpr("text", "'en' as lang", "doc_id as `order`")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_per_row(spark, name):
    docs = documents(spark, ODD, words=1, size="x", fingerprint=None, spelling=2, copies=7, kept="no", row=0)
    rows = OPERATORS[name](docs).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(ODD)))
    assert OPERATORS[name](docs.where("false")).collect() == []


def test_filters_on_odd_rows(spark):
    docs = documents(spark, ODD, words=1, copies=7, copy=9, rate="x", seed=3)
    benchmark = spark.createDataFrame([(1, prose(1, 30)), (2, None), (3, "short")], "item_id bigint, text string")
    assert {r.doc_id for r in decontamination.leaks(docs, benchmark).collect()} == {7, 8}
    assert decontamination.without_leaks(docs, benchmark).count() == len(ODD) - 2
    assert decontamination.leaks(docs, benchmark.where("false")).collect() == []
    assert decontamination.leaks(docs.where("false"), benchmark).collect() == []
    assert {r.doc_id for r in quality_rules.cleaned_documents(docs).collect()} == {7, 8, 10} - {10}
    left = simhash.without_near_duplicates(docs)
    assert left.columns == docs.columns and 8 not in {r.doc_id for r in left.collect()}
    mixed = mixing.mix(docs)
    assert set(mixed.columns) == set(docs.columns) and {r.copies for r in mixed.collect()} == {7}
    assert mixing.mix(docs.where("false")).collect() == []
