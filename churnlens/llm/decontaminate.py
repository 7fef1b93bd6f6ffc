"""Benchmark questions in the corpus, also with other numbers, names or units.

Texts become templates: each number, each name (a capitalised word, also where it
begins a sentence) and each unit after a number is replaced by a placeholder of its type.
Windows of ``WINDOW`` template words are joined by hash with those of the
benchmark. A re-parameterised question puts one value for another throughout, so
in a true match two slots hold equal values exactly where the benchmark's do;
other matches are dropped. Items shorter than a window match as exact copies alone,
but for case and punctuation: their templates would fit too many texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.tables import table
from churnlens.llm.words import mix, text_blocks, window_hashes

WINDOW = 8
#: Share of an item's windows that a document must hold.
LEAST_SHARE = 0.3
#: Bits of the filter that spares other windows the join. The filter has this size for any benchmark.
FILTER_BITS = 1 << 24
UNITS = "% mm cm m km in ft yd mi g kg mg lb oz l ml s ms min h hr hrs hours minutes seconds days weeks months years km/h mph °c °f k w kw v a hz mb gb tb $ € £ dollars euros cents meters metres miles feet inches kilometers kilograms grams pounds liters litres".split()
NUMBER, NAME, UNIT = (np.uint64(x) for x in (11, 12, 13))

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[*range(33, 36), *range(38, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
WINDOWS = "id long, hash long, slots long"


def _unit_hashes() -> np.ndarray:
    return next(text_blocks(pa.array([" ".join(UNITS)]))).hashes(lower=True)


def template(block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each word that is not mere punctuation: the template's word, the slot's value (0: no slot), its text and the word itself."""
    data, start, end = block.data, block.start.copy(), block.end.copy()
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), block.text, np.zeros(0, np.uint64)
    for edge, step, at in ((start, 1, 0), (end, -1, -1)):
        todo = np.arange(len(start))
        while len(todo):
            todo = todo[end[todo] > start[todo]]
            todo = todo[_PUNCTUATION[data[edge[todo] + at]]]
            edge[todo] += step
    some = end > start
    block.start, block.end = start[some], end[some]
    text, first = block.text[some], data[start[some]]
    value = block.hashes(lower=True)
    number = (first >= 48) & (first <= 57)
    second = data[np.minimum(block.start + 1, len(data) - 1)]
    capital = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    unit = np.append(False, number[:-1] & (text[1:] == text[:-1]))[: len(text)] & np.isin(value, _unit_hashes())
    slot = number | unit | capital
    word = np.where(number, NUMBER, np.where(unit, UNIT, np.where(slot, NAME, value)))
    return word, np.where(slot, value | np.uint64(1), np.uint64(0)), text, value


def _inside(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    bit = (hashes % np.uint64(FILTER_BITS)).astype(np.int64)
    return (wanted[bit >> 3] >> (bit & 7)) & 1 == 1


def _rows(ids: np.ndarray, hashes: np.ndarray, slots: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(ids), pa.array(hashes.view(np.int64)), pa.array(slots.view(np.int64))], ["id", "hash", "slots"])


def short_items(batch: pa.RecordBatch):
    """Items of fewer than ``WINDOW`` words, whole: id, hash, and their number of words in place of slots."""
    ids = np.asarray(batch.column(0).cast(pa.int64()))
    for block in text_blocks(batch.column(1)):
        _, _, text, value = template(block)
        bounds = np.searchsorted(text, np.arange(block.rows + 1))
        for t in np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < WINDOW)):
            words = value[bounds[t] : bounds[t + 1]]
            yield _rows(ids[block.first + t : block.first + t + 1], window_hashes(words, len(words)), np.array([len(words)], np.uint64))


def windows(batch: pa.RecordBatch, wanted: np.ndarray | None = None, short: tuple[int, ...] = ()):
    """Template windows of (id, text) rows: id, hash, and a hash of which slots hold equal values.

    ``wanted`` is a bit filter; windows outside it are left out. ``short`` are
    numbers of words whose runs are taken as they are, for items of that length.
    """
    ids = np.asarray(batch.column(0).cast(pa.int64()))
    for block in text_blocks(batch.column(1)):
        word, value, text, own = template(block)
        for n in short:
            runs = window_hashes(own, n)
            at = np.flatnonzero((text[: len(runs)] == text[n - 1 :][: len(runs)]) & _inside(runs, wanted))
            yield _rows(ids[block.first + text[at]], runs[at], np.full(len(at), n, np.uint64))
        hashes = window_hashes(word, WINDOW)
        # A window of placeholders alone says nothing.
        free = np.append(0, np.cumsum(value == 0))
        good = (text[: len(hashes)] == text[WINDOW - 1 :][: len(hashes)]) & (free[WINDOW:][: len(hashes)] - free[: len(hashes)] >= WINDOW // 2)
        if wanted is not None:
            good &= _inside(hashes, wanted)
        at = np.flatnonzero(good)
        slots = np.zeros(len(at), np.uint64)
        for i in range(WINDOW):
            for j in range(i):
                same = (value[at + i] == value[at + j]) & (value[at + i] != 0)
                slots = (slots << np.uint64(1)) | same.astype(np.uint64)
        yield _rows(ids[block.first + text[at]], hashes[at], mix(slots))


def _windows_of(rows: DataFrame, wanted: np.ndarray | None = None, short: tuple[int, ...] = ()) -> DataFrame:
    return rows.mapInArrow(lambda batches: (x for b in batches for x in windows(b, wanted, short)), WINDOWS)


def contaminated(documents: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Documents (doc_id, text) that hold a benchmark item (item_id, text): doc_id, items, share.

    ``share`` is the largest share of an item's windows found. Items without a
    word and null texts match nothing.
    """
    known = benchmark.where("item_id is not null").select("item_id", "text")
    brief = known.mapInArrow(lambda batches: (x for b in batches for x in short_items(b)), WINDOWS)
    # One number per length below WINDOW.
    short = tuple(sorted(r.slots for r in brief.select("slots").distinct().collect()))
    items = _windows_of(known).union(brief).distinct()
    sizes = items.groupBy("id").agg(F.countDistinct("hash").alias("n_windows"))
    bit = F.expr(f"cast(pmod(hash, {FILTER_BITS}) as int)")
    # At most FILTER_BITS / 32 numbers, whatever the benchmark's size.
    cells = items.select(bit.alias("bit")).groupBy(F.expr("bit div 32").alias("cell")).agg(F.expr("bit_or(shiftleft(1L, bit % 32))").alias("bits"))
    wanted = np.zeros(FILTER_BITS // 32, "<u4")
    found = cells.toPandas()
    wanted[found["cell"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).astype(np.uint32)
    mine = _windows_of(documents.select("doc_id", "text"), wanted.view(np.uint8), short).distinct()
    shared = (
        mine.withColumnRenamed("id", "doc_id").join(items, ["hash", "slots"])
        .groupBy("doc_id", "id").agg(F.countDistinct("hash").alias("n")).join(sizes, "id")
        .withColumn("share", F.col("n") / F.col("n_windows")).where(F.col("share") >= least_share)
    )
    return shared.groupBy("doc_id").agg(F.sort_array(F.collect_list("id")).alias("items"), F.max("share").alias("share"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    return documents.join(contaminated(documents, benchmark), "doc_id", "left_anti").select(*documents.columns)


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: whether it holds a benchmark item, which ones, and the largest share found."""
    documents = table(spark, data_dir, "documents")
    found = contaminated(documents, table(spark, data_dir, "benchmark"))
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.col("items").isNotNull().alias("contaminated"), F.coalesce("items", F.array().cast("array<bigint>")).alias("items"), F.coalesce("share", F.lit(0.0)).alias("share")
    )
