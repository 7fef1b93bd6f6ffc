"""Similarity join of texts: all pairs whose word 5-grams have a Jaccard similarity of 0.8 or more.

The n-grams have one global order: by the number of texts that hold them, then by
hash. This order is cut into ``FRAGMENTS``, each text's set into as many segments.
A pair's overlap is counted in each fragment by itself and summed per pair.

What is compared:

1. Texts with equal sets are one class and are compared once.
2. Similar sets share an n-gram among the rarest fifth of either. N-grams of one
   text only come first there and match nothing, so most texts drop out at once.
3. In each group of classes that share such an n-gram, all are compared with the
   one that has most n-grams in common with other texts: in a group of near
   copies, the original. That links most of them, with as many pairs as classes.
4. Pairs that these links leave apart are tested by an upper bound of their
   overlap, the sum over small cells of the order of the lesser n-gram count. Only
   pairs that pass are counted in full, so no link is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.links import components
from churnlens.llm.tables import stored, table
from churnlens.llm.words import HASH_BITS, mix, shingle_sets, text_blocks

SIMILARITY = 80  # per cent
FRAGMENTS = 8
#: N-grams are counted in parts of the hash order, in each by the next 32 bits: more n-grams make more parts, not more equal codes.
CODE_BITS = 32
#: The upper bits of a code index a filter of n-grams in two texts or more. It has a bit for so many n-grams, within these sizes.
NGRAMS_PER_BIT = 4
LEAST_FILTER_BITS, MOST_FILTER_BITS = 27, 30
#: N-grams whose frequency counts in the global order: the most frequent ones, at most so many. Others tie and follow their hash.
RANKED = 1 << 18
LEAST_RANKED = 8
#: N-grams that one task counts, about.
COUNTED = 4 << 20
#: Classes of one group that are tested against each other in one task.
TOGETHER = 4096
MOST_CELLS = 4096

TEXTS = "doc_id long, n_shingles long, class long, shared double, rare array<long>, segments array<array<long>>, cells binary"


def _sizes(text_bytes: int) -> tuple[int, int]:
    """For texts of so many bytes in all: the bits that number the parts, and those that index the filter."""
    ngrams = max(text_bytes / 6, 1)
    parts = int(np.clip(np.ceil(np.log2(ngrams / COUNTED)), 4, 16))
    return parts, int(np.clip(np.ceil(np.log2(ngrams / NGRAMS_PER_BIT)), LEAST_FILTER_BITS, MOST_FILTER_BITS))


def _codes(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part's number, and below it the n-gram's code in the part."""
    return hashes >> np.uint64(HASH_BITS - CODE_BITS - parts)


def _count_frequencies(documents: DataFrame) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """The bits that number the parts, the filter of shared n-grams, and the codes (ascending) and frequencies of the most frequent."""
    parts, filter_bits = _sizes(documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0)

    def codes(batches):
        for batch in batches:
            pieces = [[] for _ in range(1 << parts)]
            for block in text_blocks(batch.column(0)):
                found = np.sort(_codes(shingle_sets(block)[0], parts))
                cuts = np.searchsorted(found, np.arange(1, 1 << parts, dtype=np.uint64) << np.uint64(CODE_BITS))
                for own, piece in zip(pieces, np.split(found.astype(np.uint32), cuts)):
                    own.append(piece.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(range(len(pieces)), pa.int32()), pa.array([b"".join(x) for x in pieces], pa.binary())], ["part", "codes"])

    def count(rows: pa.Table) -> pa.Table:
        part = rows.column("part")[0].as_py()
        found = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in rows.column("codes") if len(x.as_buffer())] or [np.zeros(0, np.uint32)]))
        first = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, int)
        found, n = found[first], np.diff(np.append(first, len(found)))
        bits = np.zeros(1 << (filter_bits - parts), bool)
        bits[found[n > 1] >> np.uint32(CODE_BITS + parts - filter_bits)] = True
        top = np.flatnonzero(n >= LEAST_RANKED)
        top = np.sort(top[np.argsort(-n[top], kind="stable")[: RANKED >> parts]])
        whole = found[top].astype(np.uint64) | np.uint64(part << CODE_BITS)
        values = [[part], [np.packbits(bits, bitorder="little").tobytes()], [whole.tobytes()], [n[top].astype(np.uint32).tobytes()]]
        return pa.table([pa.array(x, t) for x, t in zip(values, [pa.int32(), pa.binary(), pa.binary(), pa.binary()])], ["part", "bits", "top", "n"])

    packed = documents.select("text").mapInArrow(codes, "part int, codes binary")
    rows = packed.groupBy("part").applyInArrow(count, "part int, bits binary, top binary, n binary").orderBy("part").collect()
    shared = np.zeros(1 << (filter_bits - 3), np.uint8)
    piece = len(shared) >> parts
    for row in rows:
        shared[row["part"] * piece : (row["part"] + 1) * piece] = np.frombuffer(row["bits"], np.uint8)
    top, n = (np.concatenate([np.frombuffer(r[k], kind) for r in rows] or [np.zeros(0, kind)]) for k, kind in (("top", np.uint64), ("n", np.uint32)))
    return parts, shared, top, n


def _cells(hashes: np.ndarray) -> bytes:
    """How many n-grams fall in each of about twice as many cells of the hash order."""
    bits = int(min(max(2 * len(hashes) - 1, 1).bit_length(), np.log2(MOST_CELLS)))
    return np.minimum(np.bincount((hashes >> np.uint64(HASH_BITS - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8).tobytes()


def _describe(batches, frequencies):
    """Rows (doc_id, text) to TEXTS. Only texts that can have a partner carry their set, and of equal ones in a task the first."""
    parts, shared, top, n_top = frequencies.value
    beyond = np.uint64(CODE_BITS + parts + 1 - (8 * len(shared)).bit_length())
    seen = set()
    for batch in batches:
        ids = batch.column(0).to_pylist()
        for block in text_blocks(batch.column(1)):
            hashes, bounds = shingle_sets(block)
            code = _codes(hashes, parts)
            bit = code >> beyond
            known = (shared[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
            sizes = np.diff(bounds)
            sums = np.append(np.uint64(0), np.cumsum(mix(hashes + np.uint64(1))))
            key = mix(np.diff(sums[bounds]) + sizes.astype(np.uint64)).view(np.int64)
            common = np.diff(np.append(0, np.cumsum(known))[bounds])
            # The rarest fifth, as far as other texts can share it.
            room = sizes - -(-SIMILARITY * sizes // 100) + 1 - (sizes - common)
            rows = []
            for t in range(block.rows):
                row = [ids[block.first + t], int(sizes[t]), int(key[t]) if sizes[t] else None, None, None, None, None]
                if sizes[t] and room[t] > 0 and row[2] not in seen:
                    seen.add(row[2])
                    own = hashes[bounds[t] : bounds[t + 1]]
                    mine = known[bounds[t] : bounds[t + 1]]
                    rare, codes = own[mine], code[bounds[t] : bounds[t + 1]][mine]
                    if len(top):
                        at = np.minimum(np.searchsorted(top, codes), len(top) - 1)
                        rare = rare[np.lexsort((rare, np.where(top[at] == codes, n_top[at], 0)))]
                    cuts = np.searchsorted(own, np.arange(1, FRAGMENTS, dtype=np.uint64) << np.uint64(HASH_BITS - 3))
                    row[3:] = [common[t] / sizes[t], rare[: room[t]].astype(np.int64), [x.astype(np.int64) for x in np.split(own, cuts)], _cells(own)]
                rows.append(row)
            types = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.list_(pa.int64())), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], [x.split()[0] for x in TEXTS.split(", ")])


def _similar(overlap, a, b):
    return 100 * overlap >= SIMILARITY * (a + b - overlap)


def linked(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Of the pairs (a, b), those that are similar: overlaps are counted per fragment and summed per pair."""
    segments = classes.select("class", "n", F.posexplode("segments").alias("fragment", "segment"))
    first = segments.toDF("a", "n_a", "fragment", "segment_a")
    second = segments.toDF("b", "n_b", "fragment", "segment_b")
    partial = pairs.join(first, "a").join(second, ["b", "fragment"])
    partial = partial.select("a", "b", "n_a", "n_b", F.size(F.array_intersect("segment_a", "segment_b")).alias("overlap"))
    summed = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("overlap").alias("overlap"))
    return summed.where(_similar(F.col("overlap"), F.col("n_a"), F.col("n_b"))).select("a", "b")


def groups_apart(placed: DataFrame) -> DataFrame:
    """The ``ngram`` of each group of classes that lie in several components (``root``).

    N-grams of the same classes give the same pairs, so one of them stands for all.
    """
    same = [F.count("*").alias("size"), F.bit_xor(F.xxhash64("class")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "class")).alias("y")]
    apart = placed.groupBy("ngram").agg(F.min("root").alias("r"), F.max("root").alias("s"), *same).where("r <> s")
    return apart.groupBy("size", "x", "y").agg(F.min("ngram").alias("ngram")).select("ngram")


def _possible(rows: pa.Table) -> pa.Table:
    """Pairs of a group that are in different components and can be similar by the bound from their cells."""
    key, root, n = (np.asarray(rows.column(c)) for c in ("class", "root", "n"))
    cells = [np.frombuffer(x.as_buffer(), np.uint8) for x in rows.column("cells")]
    level = np.array([len(x) for x in cells])
    # Of two texts in different components, one is outside the largest.
    roots, members = np.unique(root, return_counts=True)
    outside = root != roots[members.argmax()]
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for width in np.unique(level):
        near = np.flatnonzero((level == width) | (level == 2 * width))
        own = np.flatnonzero(outside[near])
        if not len(own):
            continue
        table_ = np.array([cells[i].reshape(width, -1).sum(1) for i in near], np.int16)
        # The lesser of two counts is the number of levels that both reach.
        bound = np.zeros((len(own), len(near)), np.float32)
        for reach in range(1, int(table_.max()) + 1):
            some = np.flatnonzero((table_ >= reach).any(0))
            reached = (table_[:, some] >= reach).astype(np.float32)
            bound += reached[own] @ reached.T
        x, y = n[near][own][:, None], n[near][None, :]
        good = _similar(np.minimum(bound, np.minimum(x, y)), x, y) & (root[near][own][:, None] != root[near][None, :])
        # Two texts with finer cells are compared by those.
        good &= np.minimum(level[near][own][:, None], level[near][None, :]) == width
        i, j = np.nonzero(good)
        a.append(key[near[own[i]]])
        b.append(key[near[j]])
    a, b = np.concatenate(a), np.concatenate(b)
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def similar_texts(documents: DataFrame) -> DataFrame:
    """Per document (doc_id unique, text): doc_id, n_shingles and component_id, the smallest doc_id it reaches by links.

    Null texts and texts without words have the empty set and link with nothing.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    frequencies = spark.sparkContext.broadcast(_count_frequencies(documents))
    texts = stored(documents.mapInArrow(lambda batches: _describe(batches, frequencies), TEXTS), "shingled-texts")
    # One row per class that can have partners.
    classes = texts.where("rare is not null").withColumnRenamed("n_shingles", "n").drop("doc_id").dropDuplicates(["class"])
    classes = stored(classes, "text-classes")
    groups = classes.select("class", "n", "shared", F.explode("rare").alias("ngram"))
    leaders = groups.groupBy("ngram").agg(F.max(F.struct("shared", "class", "n")).alias("leader"), F.count("*").alias("members")).where("members > 1")
    groups = stored(groups.join(leaders, "ngram").select("ngram", "class", "n", "members", F.col("leader.class").alias("leader"), F.col("leader.n").alias("n_leader")), "text-groups")
    near = (F.col("class") != F.col("leader")) & (100 * F.least("n", "n_leader") >= SIMILARITY * F.greatest("n", "n_leader"))
    pairs = groups.where(near).select(F.least("class", "leader").alias("a"), F.greatest("class", "leader").alias("b")).distinct()
    links = stored(linked(pairs, classes), "text-links")
    roots = components(links)

    placed = groups.join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    apart = groups_apart(placed)
    # A large group is cut into parts, and every two parts meet in one task.
    parts = F.ceil(F.col("members") / TOGETHER).cast("int")
    placed = placed.join(apart, "ngram").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("class"), "parts"))
    placed = placed.select("ngram", "class", "root", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    placed = placed.select("ngram", "class", "root", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    tested = placed.join(classes.select("class", "n", "cells"), "class").groupBy("ngram", "i", "j").applyInArrow(_possible, "a long, b long").distinct()
    more = stored(linked(tested, classes), "text-links")
    if not more.isEmpty():
        roots = components(links.union(more))

    members = texts.select("doc_id", "n_shingles", "class")
    firsts = members.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first"))
    firsts = firsts.join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    smallest = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    component = firsts.join(smallest, "root").select("class", "component_id")
    return members.join(component, "class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without near copies: of each component, the one with the smallest doc_id stays."""
    kept = similar_texts(documents).where("doc_id = component_id").select("doc_id")
    return documents.join(kept, "doc_id").select(*documents.columns)


def join_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set size and component of near copies for every document."""
    return similar_texts(table(spark, data_dir, "documents"))
