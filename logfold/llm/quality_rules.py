"""Line-first cleaning: drop bad lines, then documents that lose too much text.

Only built-in column functions are used. Each line is judged by itself for punctuation,
navigation and boilerplate; what is left of a document decides whether it stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.tables import documents, once

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 8

# Runs of two or more marks that prose does not repeat word after word.
MARK_RUN = r"[!?#*$%&<>]{2,}"
# Two or more bars between short labels, as in menus and link lists.
NAVIGATION = r"^(?:[^|]*+\|){2}"
# A word that the next one repeats.
REPEATED = r"(?:^|\s)(\S++)(?=\s++\1(?!\S))"
BOILERPLATE = (
    r"(?i)all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|"
    r"lorem ipsum|enable javascript|click here|subscribe to our newsletter"
)
ENDS_SENTENCE = r"[.!?:;…。！？：；．｡؟؛۔।॥።։][\"')\]”’」』）】》]*\s*$"
# A run of letters of scripts that leave no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{8}"


def failing_line(line: Column) -> Column:
    """Whether a line is navigation, boilerplate or broken punctuation."""
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    marks = F.regexp_count(line, F.lit(MARK_RUN))
    return (
        line.rlike(NAVIGATION)
        | ((F.length(line) < 200) & line.rlike(BOILERPLATE))
        | (F.regexp_count(line, F.lit(REPEATED)) * 3 > spaces + 1)
        | ((marks >= 3) & (marks * 5 >= spaces + 1))
        | ((spaces < 2) & line.rlike(r"\S") & ~line.rlike(ENDS_SENTENCE) & ~line.rlike(UNSPACED))
    )


def _paired(hashes: Column, gap: int) -> Column:
    """Each hash joined with the one ``gap`` places on: windows of twice the length."""
    return once(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + gap))))


def _repeated_words(df: DataFrame, words: str, out: str) -> DataFrame:
    """Add ``out``: words inside windows of eight words that occur twice or more in the text.

    Windows are compared by 64-bit hashes; only texts with a repeated window sort them.
    """
    n = F.size(words)
    df = df.withColumn(
        "_windows", F.when(n >= WINDOW, _paired(_paired(_paired(F.transform(words, lambda w: F.xxhash64(w)), 1), 2), 4))
    )
    df = df.withColumn("_windows", F.slice("_windows", 1, F.greatest(n - WINDOW + 1, F.lit(0))))
    df = df.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    order = F.col("_sorted")
    df = df.withColumn(
        "_starts",
        F.sort_array(
            F.transform(
                F.filter(
                    F.transform(
                        order,
                        lambda x, j: F.struct(
                            x["i"].alias("i"),
                            (
                                F.coalesce(F.get(order, j - 1)["h"] == x["h"], F.lit(False))
                                | F.coalesce(F.get(order, j + 1)["h"] == x["h"], F.lit(False))
                            ).alias("twice"),
                        ),
                    ),
                    lambda x: x["twice"],
                ),
                lambda x: x["i"],
            )
        ),
    )
    most = F.size("_starts") - 1
    covered = F.aggregate(
        F.zip_with(
            F.slice("_starts", 1, most), F.slice("_starts", 2, most), lambda a, b: F.least(F.lit(WINDOW), b - a)
        ),
        F.lit(WINDOW),
        lambda total, x: total + x,
    )
    df = df.withColumn(out, F.coalesce(covered, F.lit(0)).cast("long"))
    return df.drop("_windows", "_sorted", "_starts")


def clean_lines(docs: DataFrame, text: str = "text", max_lost: float = 0.3) -> DataFrame:
    """``docs`` with its text measured and cleaned line by line.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an
    earlier one), ``n_repeat_words`` (words in repeated eight-word windows),
    ``base_failed`` (under 20 words, or over 30% of them repeated), ``cleaned`` (the text
    without failing lines) and ``kept`` (not ``base_failed``, and at most ``max_lost`` of
    the characters lost). Columns of these names are replaced. A null text counts as
    empty, and an empty text is never kept. Rows are judged one by one, so repeated rows
    get equal results and an empty table stays empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    df = docs.withColumn("_words", F.array_remove(F.split(body, SPACE), ""))
    df = df.withColumn("_lines", F.split(body, "\n"))
    df = df.withColumn("_full_lines", F.filter("_lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    df = _repeated_words(df, "_words", "n_repeat_words")
    df = df.withColumn("n_words", F.size("_words").cast("long"))
    df = df.withColumns(
        {
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": (F.size("_full_lines") - F.size(F.array_distinct("_full_lines"))).cast("long"),
            "base_failed": (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30),
            "cleaned": F.array_join(F.filter("_lines", lambda line: ~failing_line(line)), "\n"),
        }
    )
    lost = F.length(body) - F.length("cleaned")
    df = df.withColumn("kept", ~F.col("base_failed") & (lost <= F.length(body) * F.lit(max_lost)))
    return df.drop("_words", "_lines", "_full_lines")


def cleaned_documents(docs: DataFrame) -> DataFrame:
    """The documents that ``clean_lines`` keeps, with their ``text`` cleaned and all other columns as they were."""
    judged = clean_lines(docs.select("text", F.struct(*docs.columns).alias("document")))
    # A filter on the verdict would be pushed below the columns it is made of, and compute them all again.
    kept = judged.select("document", F.explode(F.when(F.col("kept"), F.array("cleaned"))).alias("cleaned"))
    return kept.select(*[F.col("cleaned").alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-first quality figures and the verdict for every document."""
    return clean_lines(documents(spark, data_dir, "doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
