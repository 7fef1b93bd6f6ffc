"""Quality rules: statistics of each text, and lines that many documents of a host share.

Lines are compared by a hash of their normalised form (lower case, each run of
digits and white space as one blank). Per host, a line's distinct documents are
counted, equal texts as one; a line in more than ``LINE_LIMIT`` of them is
boilerplate and is removed. Documents that keep less than ``LEAST_LEFT`` of their
characters are rejected as depleted.

Many near copies of a text make its own lines boilerplate, too. So that one of
them stays, each common line has an owner, one of its texts: a depleted document
that owns enough of its lines is kept, and kept whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.tables import stored, table

SEPARATORS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
LINE_LIMIT = 100
LEAST_LEFT = 0.2


def words_of(text: Column) -> Column:
    """The text's words: runs of characters other than space and tab to carriage return."""
    return F.array_remove(F.split(text, SEPARATORS), "")


def lines_of(text: Column) -> Column:
    """The text's lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(line), r"[\s0-9]+", " ")))


def with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside 3-word windows that occur twice or more among ``_words``.

    Each window becomes one number, its hash above and its position below; after
    a sort, equal windows stand side by side. A text of 2^b words leaves 64 - b
    bits for the hash.
    """
    rows = rows.withColumn("_low", F.expr("shiftleft(1L, cast(ceil(log2(size(_words) + 2)) as int)) - 1"))
    rows = rows.withColumn(
        "_windows",
        F.expr(
            """if(size(_words) < 3, cast(array() as array<bigint>), sort_array(transform(sequence(0, size(_words) - 3),
               i -> (xxhash64(_words[i], _words[i + 1], _words[i + 2]) & ~_low) | i)))"""
        ),
    )
    rows = rows.withColumn(
        "_repeated",
        F.expr(
            """sort_array(transform(filter(_windows, (x, j) ->
                 (j > 0 and (_windows[greatest(j - 1, 0)] & ~_low) = (x & ~_low))
                 or (j < size(_windows) - 1 and (_windows[least(j + 1, size(_windows) - 1)] & ~_low) = (x & ~_low))),
               x -> x & _low))"""
        ),
    )
    covered = F.expr("aggregate(transform(_repeated, (x, j) -> if(j = 0, 3L, least(3L, x - _repeated[greatest(j - 1, 0)]))), 0L, (a, x) -> a + x)")
    return rows.withColumn("n_repeat_words", covered).drop("_low", "_windows", "_repeated")


def text_statistics(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, source, the base statistics and its lines as (key, chars), with a hash of the text."""
    rows = documents.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("_text"))
    rows = with_repeated_words(rows.withColumn("_words", words_of(F.col("_text"))))
    rows = rows.withColumn("_solid", F.array_join("_words", "")).withColumn("_lines", lines_of(F.col("_text")))
    return rows.select(
        "doc_id",
        "source",
        F.size("_words").cast("long").alias("n_words"),
        F.length("_solid").cast("long").alias("word_chars"),
        (F.length("_solid") - F.length(F.translate("_solid", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.transform("_lines", lambda x: F.struct(line_key(x).alias("key"), F.length(x).alias("chars"))).alias("lines"),
        F.xxhash64("_text").alias("text_key"),
    )


def judged(documents: DataFrame, line_limit: int = LINE_LIMIT, least_left: float = LEAST_LEFT) -> DataFrame:
    """The verdict on every document, with its boilerplate lines' keys.

    ``documents`` has doc_id (unique), source (the host) and text. A null text is
    empty and fails; documents of null source form one host. Columns: doc_id, the
    statistics, base_failed, kept, and boilerplate (keys of the lines to remove, or null).
    """
    statistics = stored(text_statistics(documents), "text-statistics")
    lines = statistics.select("doc_id", F.coalesce("source", F.lit("")).alias("host"), "text_key", F.explode("lines").alias("line"))
    lines = lines.select("doc_id", "host", "text_key", "line.key", "line.chars")
    common = (
        lines.select("host", "key", "text_key").distinct()
        .groupBy("host", "key").agg(F.count("*").alias("n"), F.min("text_key").alias("owner"))
        .where(F.col("n") > line_limit)
        .select("host", "key", "owner")
    )
    removed = (
        lines.join(common, ["host", "key"]).groupBy("doc_id")
        .agg(
            F.collect_set("key").alias("boilerplate"),
            F.sum("chars").alias("_removed"),
            F.sum(F.when(F.col("owner") == F.col("text_key"), F.col("chars")).otherwise(0)).alias("_owned"),
        )
    )
    chars = F.aggregate("lines", F.lit(0).cast("long"), lambda a, x: a + x.chars)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = chars - F.coalesce("_removed", F.lit(0))
    depleted = left < least_left * chars
    return (
        statistics.join(removed, "doc_id", "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~(depleted & (left + F.coalesce("_owned", F.lit(0)) < least_left * chars)))
        .withColumn("boilerplate", F.when(~depleted, F.col("boilerplate")))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "boilerplate")
    )


def without_rejected(documents: DataFrame, **limits) -> DataFrame:
    """The documents that pass, without their boilerplate lines; other columns stay as they are."""
    verdicts = judged(documents, **limits).where("kept").select(F.col("doc_id").alias("_id"), F.col("boilerplate").alias("_boilerplate"))
    lines = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("_boilerplate", line_key(x)))
    text = F.when(F.col("_boilerplate").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    joined = documents.join(verdicts, documents["doc_id"] == verdicts["_id"]).withColumn("text", text)
    return joined.select(*documents.columns)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return judged(table(spark, data_dir, "documents")).drop("boilerplate")
