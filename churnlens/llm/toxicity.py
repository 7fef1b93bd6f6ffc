"""Toxicity: two Kneser-Ney word models, of toxic and of ordinary texts, compared.

Both models predict a word from the one before. They count contexts, not
occurrences: a pair counts once for each different word before it, and a word
once for each different word before it, so repeated passages weigh no more than
one. ``DISCOUNT`` is taken off every count. What it frees goes to the shorter
context, and from a single word to its share of all documents, which both
classes use alike. An expression with at most ``DISCOUNT`` contexts in either class
therefore says nothing of its own and only its backoff counts. What remains is,
per word, the difference of the two log-likelihoods.

Insults fill a small part of a long text. The difference is therefore averaged
over passages of ``PASSAGE`` words, and the document is judged by its highest
passage and its mean. A logistic regression, fitted on labelled documents that
the word models have not seen, turns both into a probability.

Words are lower-cased and end at ASCII punctuation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.tables import stored, table
from churnlens.llm.words import PUNCTUATION, mix, text_blocks

#: Labelled documents used for fitting, at most; chosen by a hash of their ids. Tables of the models are bounded by it.
TRAINING_ROWS = 20_000
DISCOUNT = 3
PASSAGE = 3
THRESHOLD = 0.3
_FILTER = 1 << 24


@dataclass
class Evidence:
    """Differences of log-likelihood by pair and by word (continuation); keys ascend."""

    pairs: tuple[np.ndarray, np.ndarray]
    words: tuple[np.ndarray, np.ndarray]

    def of(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The difference at each word; ``first`` marks words that begin a text and so have no context."""
        before = np.append(np.uint64(0), words[:-1])
        before[first] = 0
        pair, known = _find(self.pairs, _pair(before, words))
        return np.where(known, pair, _find(self.words, words)[0])


def _pair(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + words)


def _find(entries: tuple[np.ndarray, np.ndarray], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of the wanted keys, 0 where absent, and which are present. A bit filter spares most searches."""
    keys, values = entries
    bits = np.zeros(_FILTER >> 4, bool)
    low = np.uint64(len(bits) - 1)
    bits[keys & low] = True
    out, known = np.zeros(len(wanted)), np.zeros(len(wanted), bool)
    maybe = np.flatnonzero(bits[wanted & low])
    if len(keys):
        at = np.minimum(np.searchsorted(keys, wanted[maybe]), len(keys) - 1)
        hit = keys[at] == wanted[maybe]
        out[maybe[hit]], known[maybe[hit]] = values[at[hit]], True
    return out, known


def _contexts(batches):
    """Rows (toxic, text) to the distinct runs of three words in each block of texts; 0 stands before a text."""
    for batch in batches:
        toxic = np.asarray(batch.column(0).cast(pa.int64()))
        for block in text_blocks(batch.column(1), separators=PUNCTUATION):
            words = block.hashes(lower=True)
            if not len(words):
                continue
            first = block.offsets[:-1][block.counts > 0]
            before = np.append(np.uint64(0), words[:-1])
            before[first] = 0
            earlier = np.append(np.uint64(0), before[:-1])
            earlier[first] = 0
            label = toxic[block.first + block.text]
            _, at = np.unique(_pair(earlier, _pair(before, words)) ^ label.astype(np.uint64), return_index=True)
            columns = [pa.array(x[at].view(np.int64)) for x in (earlier, before, words, label)]
            yield pa.RecordBatch.from_arrays(columns, ["earlier", "before", "word", "toxic"])


def _occurrences(batches):
    """Texts to words and how often they occur in each block."""
    for batch in batches:
        for block in text_blocks(batch.column(0), separators=PUNCTUATION):
            words, n = np.unique(block.hashes(lower=True), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def fit_evidence(labelled: DataFrame, documents: DataFrame) -> Evidence:
    """Count the contexts of labelled texts (toxic 0/1, text) and compare the two models' estimates.

    Both back off to how often a word occurs in all ``documents``, which include the labelled ones.
    """
    runs = labelled.select("toxic", "text").mapInArrow(_contexts, "earlier long, before long, word long, toxic long").distinct()
    pairs = stored(runs.groupBy("before", "word").agg(*[F.count(F.when(F.col("toxic") == c, 1)).alias(f"n{c}") for c in (0, 1)]), "word-pairs")
    freed = lambda *counts: sum(F.least(F.col(n), F.lit(DISCOUNT)) for n in counts)
    left = lambda n: F.greatest(F.col(n) - DISCOUNT, F.lit(0))
    words = pairs.groupBy("word").agg(*[F.count(F.when(F.col(f"n{c}") > 0, 1)).alias(f"types{c}") for c in (0, 1)])
    both = words.agg(F.sum("types0").alias("all0"), F.sum("types1").alias("all1"), F.sum(freed("types0", "types1")).alias("freed")).first()
    if not both["all0"] or not both["all1"]:
        nothing = (np.zeros(0, np.uint64), np.zeros(0))
        return Evidence(nothing, nothing)
    counted = documents.select("text").mapInArrow(_occurrences, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = stored(counted, "word-occurrences")
    # The weight of a backoff is shared by the classes as well, so what neither has seen compares as equal.
    shared = both["freed"] / (both["all0"] + both["all1"]) * F.col("n") / counted.agg(F.sum("n")).first()[0]
    word = lambda c: left(f"types{c}") / both[f"all{c}"] + shared
    words = stored(words.join(counted, "word").select("word", "types0", "types1", word(0).alias("p0"), word(1).alias("p1")), "word-estimates")
    totals = [F.sum(f"n{c}").alias(f"total{c}") for c in (0, 1)]
    contexts = pairs.groupBy("before").agg(*totals, F.sum(freed("n0", "n1")).alias("freed"))
    pair = lambda c: left(f"n{c}") / F.greatest(f"total{c}", F.lit(1)) + F.col("freed") / (F.col("total0") + F.col("total1")) * F.col(f"p{c}")
    # All other pairs and words compare as their backoff does.
    own_pairs = pairs.where(F.greatest("n0", "n1") > DISCOUNT).join(contexts, "before").join(words, "word")
    own_words = words.where(F.greatest("types0", "types1") > DISCOUNT)

    def entries(rows: DataFrame, *keys: str) -> tuple[np.ndarray, np.ndarray]:
        found = rows.toPandas()
        key = [found[k].to_numpy(np.int64).view(np.uint64) for k in keys]
        key = _pair(*key) if len(keys) == 2 else key[0]
        order = np.argsort(key)
        return key[order], found["value"].to_numpy(float)[order]

    return Evidence(
        entries(own_pairs.select("before", "word", F.log(pair(1) / pair(0)).alias("value")), "before", "word"),
        entries(own_words.select("word", F.log(F.col("p1") / F.col("p0")).alias("value")), "word"),
    )


def compared(documents: DataFrame, evidence: Evidence) -> DataFrame:
    """Per document (doc_id, text): ``peak``, the highest passage's mean difference, and ``mean``. Texts without words have 0."""
    shared = documents.sparkSession.sparkContext.broadcast(evidence)

    def score(batches):
        for batch in batches:
            for block in text_blocks(batch.column(1), separators=PUNCTUATION):
                peak, mean, some = np.zeros(block.rows), np.zeros(block.rows), block.counts > 0
                if some.any():
                    first = block.offsets[:-1][some]
                    difference = shared.value.of(block.hashes(lower=True), first)
                    mean[some] = np.add.reduceat(difference, first) / block.counts[some]
                    run = np.append(0, np.cumsum(difference))
                    start = np.maximum(np.arange(len(difference)) - PASSAGE + 1, block.offsets[block.text])
                    passage = (run[1:] - run[start]) / PASSAGE
                    peak[some] = np.maximum.reduceat(passage, first)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.rows), pa.array(peak), pa.array(mean)], ["doc_id", "peak", "mean"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, peak double, mean double")


def toxicity(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every document (doc_id, text) from 0 to 1.

    ``labels`` (doc_id, toxic 0/1) are the rows to learn from; those without a
    label or a document are left out. Without labels of both classes, the score is
    the share of toxic labels (0 without any). Columns: doc_id, score, predicted.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").orderBy(F.xxhash64("doc_id"), "toxic").limit(training_rows)
    # At most training_rows small rows.
    known = stored(documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id"), "labelled-texts")
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(4))
    evidence = fit_evidence(known.where(part != 0), documents)
    rest = known.where(part == 0)
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    fitting = stored(compared(rest, evidence).join(rest.select("doc_id", "toxic"), "doc_id"), "toxicity-fit")
    score = F.lit(float(share))
    if fitting.select("toxic").distinct().count() == 2:
        model = LogisticRegression(labelCol="toxic", regParam=1e-4).fit(fitting.select("toxic", array_to_vector(F.array("peak", "mean")).alias("features")))
        peak, mean = model.coefficients
        score = 1 / (1 + F.exp(-(F.col("peak") * float(peak) + F.col("mean") * float(mean) + float(model.intercept))))
    return compared(documents, evidence).select("doc_id", score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out quarter of ids."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    scores = toxicity(table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
