"""Property tests: the tokenizer against a plain statement of the rule, batch-size independence."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logfold.functions.text import line_words
from logfold.plans import colors
from logfold.streaming import jobs

from logs import write_log, write_log_files

# Spaces, other whitespace, punctuation and letters with special lower-case rules.
ALPHABET = [" ", " ", "a", "B", "Σ", "σ", "İ", "I", "\t", "\n", "É", "ß", "ǅ", "ﬁ", ",", "'", "’", "́", " "]


def reference_words(line: str) -> list[str]:
    """Lower-case the whole line, split on U+0020, drop trailing empty words (all of them for blank lines)."""
    folded = line.lower()
    if folded == "":
        return [""]
    words = folded.split(" ")
    while words and words[-1] == "":
        words.pop()
    return words


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=14), min_size=50, max_size=120))
def test_tokenizer_matches_rule(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    got = {r.i: list(r.w) for r in df.select("i", line_words(F.col("s")).alias("w")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == reference_words(s), repr(s)


def test_stream_result_does_not_depend_on_batch_size(spark, scratch):
    rows = [(i + 1, None, f"{u},{c}") for i, (u, c) in enumerate(
        [("ann", "red"), ("bob", "blue"), ("ann", "blue"), ("cid", "green"), ("bob", "BLUE"), ("ann", "red"),
         ("dee", "red"), ("cid", "black"), ("dee", "green"), ("bob", "red"), ("eve", "red"), ("ann", "green")]
    )]
    want = sorted(map(tuple, colors.color_counts(spark, write_log(spark, scratch, "vote_log", rows)).collect()))
    for files in (1, 4, 12):
        folder = os.path.join(scratch, f"in{files}")
        write_log_files(spark, folder, rows, files)
        for n, name in enumerate(sorted(os.listdir(folder))):
            os.utime(os.path.join(folder, name), (1_700_000_000 + n, 1_700_000_000 + n))
        out, ckpt = os.path.join(scratch, f"out{files}"), os.path.join(scratch, f"ck{files}")
        for q in jobs.run_color_count_stream(spark, folder, out, ckpt, name=None, max_files_per_trigger=1):
            q.awaitTermination()
        assert sorted(map(tuple, jobs.final_color_counts(spark, out).collect())) == want
