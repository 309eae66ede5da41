"""Favorite colors: retraction order, zero rows and vote validation."""

import pytest

from logfold.plans import colors

from logs import write_log


def votes_dir(spark, scratch, values):
    return write_log(spark, scratch, "vote_log", [(i + 1, None, v) for i, v in enumerate(values)])


def test_switch_retracts_before_adding_and_keeps_zero(spark, scratch):
    d = votes_dir(spark, scratch, ["ann,blue", "bob,green", "ann,red", "cid,red"])
    updates = [(r.color, r["count"]) for r in colors.color_count_updates(spark, d).orderBy("seq", "sub").collect()]
    assert updates == [("blue", 1), ("green", 1), ("blue", 0), ("red", 1), ("red", 2)]
    assert sorted(tuple(r) for r in colors.color_counts(spark, d).collect()) == [("blue", 0), ("green", 1), ("red", 2)]


def test_repeated_vote_emits_retraction_and_addition(spark, scratch):
    d = votes_dir(spark, scratch, ["ann,red", "ann,red"])
    updates = [(r.sub, r.color, r["count"]) for r in colors.color_count_updates(spark, d).orderBy("seq", "sub").collect()]
    assert updates == [(1, "red", 1), (0, "red", 0), (1, "red", 1)]


def test_invalid_vote_leaves_previous_standing(spark, scratch):
    d = votes_dir(spark, scratch, ["ann,red", "ann,black", "ann"])
    assert [tuple(r) for r in colors.color_counts(spark, d).collect()] == [("red", 1)]


@pytest.mark.parametrize(
    "value, accepted, reason",
    [
        ("ANN,RED,x", ("ann", "red"), None),
        (",red", ("", "red"), None),
        ("user,red,", ("user", "red"), None),
        ("ann", None, "no_comma"),
        ("ann, red", None, "color_not_allowed"),
        ("ann,,red", None, "color_not_allowed"),
        ("ann,", None, "missing_field"),
        (",", None, "missing_field"),
        (",,", None, "missing_field"),
        (None, None, "null_value"),
        (" Ann\t,Green", (" ann\t", "green"), None),
    ],
)
def test_vote_validation(spark, scratch, value, accepted, reason):
    d = votes_dir(spark, scratch, [value])
    staged = [(r.user, r.color) for r in colors.staged_votes(spark, d).collect()]
    assert staged == ([accepted] if accepted else [])
    rejected = [r.reason for r in colors.vote_rejects(spark, d).collect()]
    assert rejected == ([reason] if reason in ("null_value", "missing_field") else [])


def test_counts_sum_to_users_and_deltas_sum_to_counts(spark):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    counts = {r.color: r["count"] for r in colors.color_counts(spark, d).collect()}
    users = colors.current_votes(spark, d).count()
    assert sum(counts.values()) == users
    sums = {}
    for r in colors.vote_deltas(spark, d).collect():
        sums[r.color] = sums.get(r.color, 0) + r.delta
    assert sums == counts
    switches = sum(r.switches for r in colors.vote_transitions(spark, d).collect())
    assert switches == colors.staged_votes(spark, d).count() - users


def test_counts_by_day_keep_colors_at_zero(spark, scratch):
    import datetime as dt

    write_log(spark, scratch, "vote_log", [(2, None, "ann,red"), (5, None, "ann,blue"), (6, None, "bo,blue")])
    days = [(1, dt.date(2026, 3, 1)), (3, dt.date(2026, 3, 2)), (4, dt.date(2026, 3, 3)), (7, dt.date(2026, 3, 4))]
    spark.createDataFrame(days, "seq bigint, day date").write.parquet(f"{scratch}/arrival_days.parquet")
    got = sorted((r.day.day, r.color, r["count"]) for r in colors.color_counts_by_day(spark, scratch).collect())
    assert got == [(2, "red", 1), (3, "red", 1), (4, "blue", 2), (4, "red", 0)]
