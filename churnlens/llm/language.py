"""Language of web pages: the text's likelihood joined with what the page and its address say.

Five kinds of evidence are multiplied, each as a probability given the language:

- the text: frequencies of letter sequences, learned from documents of known language;
- the language that the markup declares;
- the language code in the address's path, and the address suffix (such as ``de``);
- the host's other pages.

How far declarations and suffixes can be trusted is not assumed but counted over
all pages, weighted by what their texts say. A host's prior starts from that of its
domain, this from its suffix's, this from all pages'; every level moves away from
the one above as its own pages grow in number. A page does not count for itself.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.tables import stored, table
from churnlens.llm.words import mix

#: Texts per language from which letter sequences are learned, at most; chosen by a hash of their ids.
TRAINING_TEXTS = 2_000
#: Cells for sequences of four bytes. The table has this size for any input.
CELLS = 1 << 18
#: Letter sequences overlap, so a text's evidence is tempered, and bounded against a wrong certainty.
TEMPER, MOST_TEXT = 0.25, 12.0
#: Pages that the level above is worth.
PRIOR_PAGES = 5.0


def visible_text(html: Column) -> Column:
    """A page's text without scripts, styles, comments and tags."""
    return F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*+>|&[a-z0-9#]++;", " ")


def _sequences(text: str) -> np.ndarray:
    """Cells of all runs of four bytes, in lower case."""
    data = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint64)
    if len(data) < 4:
        return np.zeros(0, np.int64)
    runs = data[:-3] << np.uint64(24) | data[1:-2] << np.uint64(16) | data[2:-1] << np.uint64(8) | data[3:]
    return (mix(runs) % np.uint64(CELLS)).astype(np.int64)


def learn_letters(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and for each the log-probability of every cell, from documents (doc_id, text, lang)."""
    known = documents.where("lang is not null and text is not null")
    languages = sorted(r[0] for r in known.select("lang").distinct().collect())
    # A bounded number of rows per language, found without a look at their texts.
    chosen = [known.where(F.col("lang") == x).select("doc_id", "lang").orderBy(F.xxhash64("doc_id")).limit(TRAINING_TEXTS) for x in languages]
    if not languages:
        return [], np.zeros((0, CELLS))
    texts = known.select("doc_id", "text").join(F.broadcast(reduce(DataFrame.union, chosen)), "doc_id").select("lang", "text")

    def count(batches):
        counts = np.zeros((len(languages), CELLS), np.int64)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[languages.index(lang)] += np.bincount(_sequences(text), minlength=CELLS)
        rows, cells = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(cells), pa.array(counts[rows, cells])], ["language", "cell", "n"])

    found = texts.mapInArrow(count, "language long, cell long, n long").groupBy("language", "cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((len(languages), CELLS))
    counts[found["language"], found["cell"]] = found["n"]
    return languages, np.log((counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * CELLS))


def text_evidence(pages: DataFrame, log_p: np.ndarray) -> DataFrame:
    """Per page (page_id, text): the tempered log-likelihood of its text in each language, the best at 0."""
    letters = pages.sparkSession.sparkContext.broadcast(log_p.astype(np.float32))

    def score(batches):
        for batch in batches:
            rows = np.array([letters.value[:, _sequences(x or "")].sum(1, dtype=float) for x in batch.column(1).to_pylist()])
            rows = np.maximum(TEMPER * (rows - rows.max(1, keepdims=True)), -MOST_TEXT) if len(rows) else rows
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(rows), pa.list_(pa.float64()))], ["page_id", "text_log"])

    return pages.select("page_id", "text").mapInArrow(score, "page_id long, text_log array<double>")


def _normalised(logs: Column) -> Column:
    """Probabilities from log-weights."""
    weights = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(weights, lambda w: w / F.aggregate(weights, F.lit(0.0), lambda a, x: a + x))


def _plus(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def identified(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """The language of every page (page_id unique, url, html): page_id, lang, probability, text_lang, declared.

    Missing html, address or declaration is simply no evidence: a page without any
    takes the most frequent language. Without documents of known language, lang is null.
    """
    languages, log_p = learn_letters(documents)
    address = F.lower(F.coalesce("url", F.lit("")))
    host = F.regexp_extract(address, r"^[a-z][a-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)
    empty = lambda c: F.when(c != "", c)
    pages = pages.select(
        "page_id",
        visible_text(F.col("html")).alias("text"),
        empty(F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1))).alias("declared"),
        empty(F.regexp_extract(address, r"^[^?#]*?[^:/]/([a-z]{2})(?:[/?#]|\z)", 1)).alias("path"),
        empty(host).alias("host"),
        empty(F.regexp_extract(host, r"([^.]+\.[^.]+)\z", 1)).alias("domain"),
        empty(F.regexp_extract(host, r"\.([^.]+)\z", 1)).alias("suffix"),
    )
    if not languages:
        return pages.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(0.0).alias("probability"), F.lit(None).cast("string").alias("text_lang"), "declared")
    rows = stored(text_evidence(pages, log_p).join(pages.drop("text"), "page_id"), "page-evidence")
    rows = rows.withColumn("by_text", _normalised(F.col("text_log")))
    sums = [F.sum(F.col("by_text")[i]).alias(f"s{i}") for i in range(len(languages))]
    as_array = F.array(*[F.col(f"s{i}") for i in range(len(languages))])
    total = rows.agg(*sums).first()
    rows = rows.withColumn("all", F.array(*[F.lit(float(x or 0)) for x in total]))
    n_all = F.aggregate("all", F.lit(0.0), lambda a, x: a + x)
    rows = rows.withColumn("prior", F.transform("all", lambda x: (x + 1) / (n_all + len(languages))))

    # What a declaration or path says: its frequency among pages of each language.
    logs = F.col("text_log")
    for source in ("declared", "path"):
        counted = rows.where(F.col(source).isNotNull()).groupBy(source).agg(*sums).select(source, as_array.alias(f"{source}_n"))
        rows = rows.join(counted, source, "left")
        share = F.zip_with(f"{source}_n", "all", lambda x, n: F.log((x + 0.1) / (n + 1)))
        logs = F.when(F.col(f"{source}_n").isNull(), logs).otherwise(_plus(logs, share))
    # Priors from the widest level to the host; each without the page itself.
    for level in ("suffix", "domain", "host"):
        counted = rows.where(F.col(level).isNotNull()).groupBy(level).agg(*sums).select(level, as_array.alias(f"{level}_n"))
        rows = rows.join(counted, level, "left")
        others = F.zip_with(f"{level}_n", "by_text", lambda n, x: F.greatest(n - x, F.lit(0.0)))
        n = F.aggregate(others, F.lit(0.0), lambda a, x: a + x)
        smoothed = F.zip_with(others, "prior", lambda x, p: (x + PRIOR_PAGES * p) / (n + PRIOR_PAGES))
        rows = rows.withColumn("prior", F.when(F.col(f"{level}_n").isNull(), F.col("prior")).otherwise(smoothed))
    rows = rows.withColumn("posterior", _normalised(_plus(logs, F.transform("prior", lambda p: F.log(p)))))
    names = F.array(*[F.lit(x) for x in languages])
    likeliest = lambda c: names[(F.array_position(c, F.array_max(c)) - 1).cast("int")]
    return rows.select("page_id", likeliest(F.col("posterior")).alias("lang"), F.array_max("posterior").alias("probability"), likeliest(F.col("by_text")).alias("text_lang"), "declared")


def identify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page."""
    return identified(table(spark, data_dir, "pages"), table(spark, data_dir, "documents"))
