"""Profiles of deleted users leave both stored logs; other parts of the logs are not written again."""

import glob
import os

from logfold.plans import enrichment, erasure
from logfold.streaming import jobs

from logs import write_log

PROFILES = [(1, "ann", "A1"), (2, "bob", "B1"), (30, "ann", None), (40, "ann", "A2"), (99, "gone", None)]
LOOKS_LIKE_A_PROFILE = "pen,UserInfo=[A1]"
PURCHASES = [(10, "ann", LOOKS_LIKE_A_PROFILE), (11, "bob", "cup"), (35, "ann", "hat"), (50, "ann", "bag"), (60, "bob", "cap"), (70, "new", "x")]
LEFT = {
    10: f"Purchase={LOOKS_LIKE_A_PROFILE},UserInfo=null", 11: "Purchase=cup,UserInfo=[B1]", 35: "Purchase=hat,UserInfo=null",
    50: "Purchase=bag,UserInfo=[A2]", 60: "Purchase=cap,UserInfo=[B1]", 70: "Purchase=x,UserInfo=null",
}


def files(out):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{out}/*/*/*.parquet")}


def logs(spark, scratch):
    write_log(spark, scratch, "profile_log", PROFILES)
    write_log(spark, scratch, "purchase_log", PURCHASES)
    return f"{scratch}/purchase_log.parquet", f"{scratch}/profile_log.parquet"


def test_only_parts_with_deleted_users_are_rewritten(spark, scratch):
    paths, out = logs(spark, scratch), f"{scratch}/out"
    enrichment.publish_enrichment(spark, *paths, out)
    before = files(out)
    erasure.erase_profiles(spark, *paths, out)
    after = files(out)
    assert {r.seq: r.enriched for r in spark.read.parquet(f"{out}/{enrichment.LEFT_LOG}").collect()} == LEFT
    inner = {r.seq: r.enriched for r in spark.read.parquet(f"{out}/{enrichment.INNER_LOG}").collect()}
    assert inner == {seq: text for seq, text in LEFT.items() if seq in (11, 50, 60)}
    # Ranges are 8 positions wide: only the first holds a profile that was deleted later.
    changed = {os.path.basename(os.path.dirname(p)) for p in before.items() - after.items() for p in [p[0]]}
    assert changed == {"_batch=0"} and len(before) > 4
    erasure.erase_profiles(spark, *paths, out)
    assert files(out) == after


def test_logs_of_the_stream_are_erased_too(spark, scratch):
    paths, out = logs(spark, scratch), f"{scratch}/out"
    for query in jobs.run_enrichment_stream(spark, scratch, out, f"{scratch}/check"):
        query.awaitTermination()
    erasure.erase_profiles(spark, *paths, out)
    left = jobs.final_enrichment(spark, f"{out}/{enrichment.LEFT_LOG}").collect()
    assert {r.seq: r.enriched for r in left} == LEFT
    inner = jobs.final_enrichment(spark, f"{out}/{enrichment.INNER_LOG}").collect()
    assert {r.seq for r in inner} == {11, 50, 60}


def test_a_part_may_lose_all_its_rows(spark, scratch):
    write_log(spark, scratch, "profile_log", [(1, "ann", "A1"), (30, "ann", None)])
    write_log(spark, scratch, "purchase_log", [(10, "ann", "pen")])
    paths, out = (f"{scratch}/purchase_log.parquet", f"{scratch}/profile_log.parquet"), f"{scratch}/out"
    enrichment.publish_enrichment(spark, *paths, out)
    erasure.erase_profiles(spark, *paths, out)
    assert spark.read.parquet(f"{out}/{enrichment.INNER_LOG}").count() == 0
