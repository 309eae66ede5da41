"""Point-in-time enrichment: new, missing, updated, late and deleted users."""

from logfold.plans import enrichment, profiles

from logs import write_log

# Users and purchases made up for the test.
EVENTS = [
    (1, "purchase", "kim", "kite"),
    (2, "user", "lou", ""),
    (3, "user", "kim", "Nick=K"),
    (4, "purchase", "lou", "rope, 3 m"),
    (5, "user", "kim", None),
    (6, "purchase", "kim", "kite"),
    (7, "user", "kim", "Nick=K2"),
    (8, "purchase", "kim", "string"),
    (9, "purchase", "kim", "string"),
    (10, "purchase", "KIM", "glue"),
    (11, "user", "lou", "Nick=L"),
]

LEFT = [
    (1, "kim", "Purchase=kite,UserInfo=null"),
    (4, "lou", "Purchase=rope, 3 m,UserInfo=[]"),
    (6, "kim", "Purchase=kite,UserInfo=null"),
    (8, "kim", "Purchase=string,UserInfo=[Nick=K2]"),
    (9, "kim", "Purchase=string,UserInfo=[Nick=K2]"),
    (10, "KIM", "Purchase=glue,UserInfo=null"),
]


def scenario(spark, scratch):
    write_log(spark, scratch, "profile_log", [(s, k, v) for s, side, k, v in EVENTS if side == "user"])
    write_log(spark, scratch, "purchase_log", [(s, k, v) for s, side, k, v in EVENTS if side == "purchase"])
    return scratch


def test_left_join_sees_table_as_of_arrival(spark, scratch):
    d = scenario(spark, scratch)
    assert sorted(tuple(r) for r in enrichment.enriched_purchases_left(spark, d).collect()) == LEFT


def test_inner_join_is_matched_part_of_left(spark, scratch):
    d = scenario(spark, scratch)
    inner = sorted(tuple(r) for r in enrichment.enriched_purchases_inner(spark, d).collect())
    assert inner == [r for r in LEFT if not r[2].endswith("UserInfo=null")]
    assert len(inner) == 3


def test_outcomes(spark, scratch):
    d = scenario(spark, scratch)
    got = {r.seq: r.outcome for r in enrichment.enrichment_outcomes(spark, d).collect()}
    assert got == {1: "not_yet", 4: "matched", 6: "deleted", 8: "matched", 9: "matched", 10: "unknown"}


def test_current_profile_joins_use_final_table(spark, scratch):
    d = scenario(spark, scratch)
    live = {r.user: r.profile for r in profiles.live_profiles(spark, d).collect()}
    assert live == {"kim": "Nick=K2", "lou": "Nick=L"}
    inner = sorted(r.seq for r in enrichment.current_profile_join(spark, d).collect())
    assert inner == [1, 4, 6, 8, 9]
    stale = sorted(r.seq for r in enrichment.stale_enrichments(spark, d).collect())
    assert stale == [1, 4, 6]


def test_profile_changelog_views(spark, scratch):
    d = scenario(spark, scratch)
    kinds = {r.seq: r.kind for r in profiles.profile_deltas(spark, d).collect()}
    assert kinds == {2: "insert", 3: "insert", 5: "delete", 7: "insert", 11: "update"}
    history = sorted((r.user, r.valid_from, r.valid_to) for r in profiles.profile_history(spark, d).collect())
    assert history == [("kim", 3, 5), ("kim", 7, None), ("lou", 2, 11), ("lou", 11, None)]
    compacted = sorted((r.key, r.seq) for r in profiles.compact_profiles(spark, d).collect())
    assert compacted == [("kim", 7), ("lou", 11)]
    churn = {r.user: (r.inserts, r.updates, r.deletes, r.live) for r in profiles.profile_churn(spark, d).collect()}
    assert churn == {"kim": (2, 0, 1, True), "lou": (1, 1, 0, True)}


def test_merge_applies_upserts_and_deletes_once(spark, scratch):
    from logfold.operators import merge as store

    d = scenario(spark, scratch)
    log = spark.read.parquet(f"{d}/profile_log.parquet")
    path = store.new_store(spark, "test_profile_store")
    store.create(profiles.lookup_table(log.where("seq <= 3")), path, through=3)
    profiles.merge_profiles(spark, path, log)
    profiles.merge_profiles(spark, path, log)
    live = sorted((r.user, r.profile) for r in store.read(spark, path).collect())
    assert live == [("kim", "Nick=K2"), ("lou", "Nick=L")]


def test_merge_into_an_empty_table(spark, scratch):
    d = scenario(spark, scratch)
    live = sorted((r.user, r.profile) for r in profiles.live_profiles_merge(spark, d, cut=0).collect())
    assert live == [("kim", "Nick=K2"), ("lou", "Nick=L")]


def test_lag_counts_from_the_version_used(spark, scratch):
    d = scenario(spark, scratch)
    got = {r.seq: (r.profile_seq, r.lag) for r in enrichment.enrichment_lag(spark, d).collect()}
    assert got == {1: (None, None), 4: (2, 2), 6: (None, None), 8: (7, 1), 9: (7, 2), 10: (None, None)}


def test_field_shapes(spark, scratch):
    write_log(spark, scratch, "profile_log", [(1, "a", "First=Ann, City=,Bo"), (2, "b", ""), (3, "c", None), (4, "d", "First = x=,,First=y")])
    got = {(r.field, r.shape): r.records for r in profiles.profile_field_profile(spark, scratch).collect()}
    assert got == {("First", "pair"): 2, ("City", "no_value"): 1, ("", "bare"): 1, ("", "empty"): 2}


def test_publishing_twice_appends_each_run_once(spark, scratch):
    d = scenario(spark, scratch)
    for _ in range(2):
        enrichment.publish_enrichment(spark, f"{d}/purchase_log.parquet", f"{d}/profile_log.parquet", f"{d}/out")
    assert spark.read.parquet(f"{d}/out/user-purchases-left-join").count() == 2 * len(LEFT)
