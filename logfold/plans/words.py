"""Word counting over a log of text lines.

Each line is lower-cased as a whole (Unicode default mapping, no locale), then
split on U+0020 only: tabs, newlines and punctuation stay inside words; empty
words from leading or doubled spaces count; trailing empty words are dropped.
The record key is ignored. A null line is rejected (quarantined) and counts
nothing. The final word table is an aggregate with map-side combining, so
frequent words cost one partial row per task; the per-token update log runs
per (word, range of positions) so frequent words are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.functions.records import long_be_bytes
from logfold.functions.text import line_words
from logfold.operators import merge as store
from logfold.operators.ordered import plan_buckets, running_folds
from logfold.operators.sketches import distinct_counts, heavy_hitters
from logfold.session import configure
from logfold.sources.logs import LINE_LOG, midpoint_cut, read_log, read_named_log, write_log

# Lines per range of the per-token update scan (a line has a few dozen words).
LINES_PER_RANGE = 40_000


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_named_log(spark, data_dir, LINE_LOG)


def tokens(lines: DataFrame, *extra: str) -> DataFrame:
    """One row per word: ``seq``, ``pos`` (0-based in its line), ``word``, plus ``extra`` columns."""
    return lines.where(F.col("value").isNotNull()).select(
        "seq", *extra, F.posexplode(line_words(F.col("value"))).alias("pos", "word")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: null lines, which cannot be split."""
    return lines.where(F.col("value").isNull()).select("seq", "key", F.lit("null_value").alias("reason"))


def word_table(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def count_records(table: DataFrame) -> DataFrame:
    """Word counts as output-log records: the word as key, the count as 8 big-endian bytes."""
    return table.select(F.col("word").alias("key"), long_be_bytes(F.col("count")).alias("value"))


def ranked(table: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank``; the window sees at most ``n`` rows."""
    top = table.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *table.columns)


# ---------------------------------------------------------------- queries


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line split into its case-folded words with their positions."""
    return tokens(read_lines(spark, data_dir)).select("seq", F.col("pos").cast("int"), "word")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final word table: each distinct case-folded word and its number of occurrences."""
    return word_table(tokens(read_lines(spark, data_dir)))


def word_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running count of each word after every token, in arrival order."""
    return running_counts(read_lines(spark, data_dir))


def running_counts(lines: DataFrame) -> DataFrame:
    ranges = plan_buckets(lines, "seq", rows_per_bucket=LINES_PER_RANGE)
    counted = running_folds(
        tokens(lines),
        keys=["word"],
        order=["seq", "pos"],
        buckets=ranges,
        folds={"count": ("count", F.lit(1))},
    )
    return counted.select("seq", F.col("pos").cast("int"), "word", "count")


def top_words(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words; ties by word in code point order."""
    table = word_count(spark, data_dir)
    return ranked(table, [F.desc("count"), F.asc("word")], n)


def word_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per UTC calendar day of the line's producer time."""
    words = tokens(read_lines(spark, data_dir), "produced_at")
    return words.groupBy(F.to_date("produced_at").alias("day"), "word").agg(F.count(F.lit(1)).alias("count"))


def trending_words(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` words of each UTC day whose use rose most against the day before; ties by word."""
    counts = word_counts_by_day(spark, data_dir)
    before = counts.select(F.date_add("day", 1).alias("day"), "word", F.col("count").alias("before"))
    rises = counts.join(before, ["day", "word"], "left").join(before.select("day").distinct(), "day", "left_semi")
    rises = rises.withColumn("rise", F.col("count") - F.coalesce("before", F.lit(0))).where("rise > 0")
    order = Window.partitionBy("day").orderBy(F.desc("rise"), "word")
    ranked_rises = rises.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked_rises.select("day", "rank", "word", "count", "rise")


def export_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final word counts in the shape of the word-count output log."""
    return count_records(word_count(spark, data_dir))


def distinct_words_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words, from a mergeable sketch (exact for small vocabularies)."""
    words = tokens(read_lines(spark, data_dir))
    return distinct_counts(words, "word").select(F.col("estimate").alias("distinct_words"))


def heavy_hitter_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that make up at least 0.1% of all tokens, from one bounded-memory pass."""
    words = tokens(read_lines(spark, data_dir))
    return heavy_hitters(words, "word", share=0.001, tolerance=0.0001).select(
        F.col("item").alias("word"), "est_count"
    )


def word_count_upsert(spark: SparkSession, data_dir: str, cut: int | None = None) -> DataFrame:
    """Merge lines after ``cut`` into a stored word table built from the lines up to ``cut``.

    The stored table is created in a fresh folder under the shared storage root;
    the merge reads only newer lines. Returns the stored table after the merge.
    """
    lines = read_lines(spark, data_dir)
    if cut is None:
        cut = midpoint_cut(lines)
    path = store.new_store(spark, "word_count_store")
    store.create(word_table(tokens(lines.where(F.col("seq") <= cut))), path, through=cut)
    merge_word_counts(spark, path, lines)
    return store.read(spark, path)


def merge_word_counts(spark: SparkSession, path: str, lines: DataFrame) -> int:
    """Upsert the counts of lines newer than the stored table's last merge."""
    return store.merge(
        spark,
        path,
        lines,
        keys=["word"],
        changes=lambda new: word_table(tokens(new)),
        combine=lambda old, new: [
            (F.coalesce(old("count"), F.lit(0)) + F.coalesce(new("count"), F.lit(0))).alias("count")
        ],
        rejects=rejected_lines,
    )


def publish_word_counts(spark: SparkSession, line_log_path: str, out_dir: str) -> None:
    """Batch job: quarantine null lines, write the word table and the word-count output log."""
    configure(spark)
    lines = read_log(spark, line_log_path)
    rejected_lines(lines).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    table = word_table(tokens(lines))
    table.write.mode("overwrite").parquet(f"{out_dir}/word_counts")
    count_records(spark.read.parquet(f"{out_dir}/word_counts")).write.mode("overwrite").parquet(
        f"{out_dir}/word-count-output"
    )


def publish_word_count_updates(spark: SparkSession, line_log_path: str, out_dir: str) -> None:
    """Batch job: append the count of each word after every token to the word-count output log."""
    configure(spark)
    write_log(running_counts(read_log(spark, line_log_path)), f"{out_dir}/updates/word-count-output")


# ---------------------------------------------------------------- reference SQL (DuckDB)
#
# The same results stated in DuckDB SQL over the log tables, used to test the
# jobs. DuckDB's lower() applies simple case mapping only, so the final-sigma
# and dotted-capital-I rules of the Unicode default full mapping are applied
# first: a capital sigma after a letter (skipping case-ignorable characters)
# and not before one becomes a final sigma, and a dotted capital I becomes
# i plus a combining dot.

# Case-ignorable characters that may sit between a final sigma and its letters.
_CASE_IGNORABLE = (
    r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:"
    r"\x{00AD}\x{00B7}\x{0387}\x{05F4}\x{2018}\x{2019}\x{2024}\x{2027}\x{FE13}\x{FE52}\x{FE55}\x{FF07}\x{FF0E}\x{FF1A}"
)


def fold_case_sql(text: str) -> str:
    """DuckDB expression lower-casing ``text`` by the Unicode default full mapping."""
    c = _CASE_IGNORABLE
    return (
        f"lower(regexp_replace(replace({text}, 'İ', 'i̇'), "
        f"'(\\p{{L}}[{c}]*)Σ([{c}]*(?:[^\\p{{L}}{c}]|$))', '\\1ς\\2', 'g'))"
    )


_TOKENS_SQL = f"""
folded AS (
    SELECT seq, produced_at, {fold_case_sql('value')} AS line
    FROM line_log WHERE value IS NOT NULL
),
split AS (
    SELECT seq, produced_at,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS words
    FROM folded
),
tokens AS (
    SELECT seq, produced_at, unnest(words) AS word, CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS pos
    FROM split
)"""

LINE_TOKENS_SQL = f"WITH {_TOKENS_SQL} SELECT seq, pos, word FROM tokens"

WORD_COUNT_SQL = f"WITH {_TOKENS_SQL} SELECT word, CAST(count(*) AS BIGINT) AS count FROM tokens GROUP BY word"

WORD_COUNT_UPDATES_SQL = f"""WITH {_TOKENS_SQL}
SELECT seq, pos, word, CAST(row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS BIGINT) AS count
FROM tokens"""

TOP_WORDS_SQL = f"""WITH {_TOKENS_SQL},
counts AS (SELECT word, CAST(count(*) AS BIGINT) AS count FROM tokens GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 100"""

WORD_COUNTS_BY_DAY_SQL = f"""WITH {_TOKENS_SQL}
SELECT CAST(timezone('UTC', produced_at) AS DATE) AS day, word, CAST(count(*) AS BIGINT) AS count
FROM tokens GROUP BY ALL"""

EXPORT_WORD_COUNTS_SQL = f"""WITH {_TOKENS_SQL},
counts AS (SELECT word, count(*) AS n FROM tokens GROUP BY word)
SELECT word AS key, unhex(lpad(hex(n), 16, '0')) AS value FROM counts"""

DISTINCT_WORDS_SQL = f"WITH {_TOKENS_SQL} SELECT CAST(count(DISTINCT word) AS BIGINT) AS distinct_words FROM tokens"
