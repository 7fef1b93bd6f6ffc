"""Sampled segmentations of texts into SentencePiece tokens, and decoding.

All ways to spell a text with the vocabulary's pieces form a lattice. A way's
probability is the product of its pieces', taken as inverse to their merge rank
(Zipf's law). ``samples`` different ways are drawn without replacement by Gumbel
top-k: every way's log-probability gets Gumbel noise, and the largest sums win.

The sums are not drawn one by one. A* search goes down the lattice with the
largest sum of each set of ways: the first way follows the largest throughout;
wherever it turns off, the ways left behind form a set whose largest sum is known
from its probability. The best of these sets holds the next way, and so on. Noise
comes from the row's key and places in the text alone, so results do not depend on
partitions or on reruns.

No piece reaches across the start of a blank or a line break. Distinct words are
therefore looked up once per block of texts, and all words advance side by side.
"""

from __future__ import annotations

import os
import posixpath
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from churnlens.llm.tables import table
from churnlens.llm.words import Block, mix, text_blocks

SAMPLES = 2
#: Text whose distinct words are looked up together. Larger blocks repeat fewer words and take more memory, about 250 times their size.
BLOCK_BYTES = 1 << 20
SCHEMA = "doc_id long, sample int, ids array<int>, log_probability double, inclusion double"


class Vocabulary:
    """Pieces of a model with byte fallback: spelling, token ids, log-probabilities."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self.spelling, self.search, ranked = {}, ahocorasick.Automaton(), []
        self.byte_id = np.zeros(256, np.int32)
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_id[int(piece[3:5], 16)] = i
                self.spelling[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i)):
                piece = piece.replace("▁", " ")
                self.spelling[i] = piece.encode()
                if "\n" not in piece and " " not in piece.lstrip(" "):
                    self.search.add_word(piece, (i << 8) | len(piece))
                    ranked.append(i)
        self.search.make_automaton()
        #: Whether every comma and full stop after a Latin letter starts a piece.
        follows = re.compile(r"[A-Za-z\u00c0-\u00ff][.,]")
        self.marks_apart = not any(follows.search(x) for x in self.search)
        weight = np.zeros(model.get_piece_size() + 1)
        weight[ranked] = 1 / (10 + np.arange(len(ranked)))
        self.log_p = np.log(np.maximum(weight / weight.sum(), 1e-9))


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> Vocabulary:
    return Vocabulary(model_file)


class Lattice:
    """The lattices of distinct words in a row: a node is a place between characters, an edge a piece.

    Edges lead from a piece's end to its start, the order in which pieces are found,
    so a way spells a word from its last piece to its first.
    ``id`` of an edge is a token id, or -1 - c for a character c that is spelled in bytes.
    """

    def __init__(self, words: list[str], pieces: Vocabulary):
        sizes = np.array([len(w) for w in words])
        self.first = np.cumsum(sizes + 1) - sizes - 1
        self.last = self.first + sizes
        joined = "\n".join(words)
        # Edges are many, so their numbers take 32 bits and each step's are let go after it.
        found = np.fromiter(chain.from_iterable(pieces.search.iter(joined)), np.int32)
        start, ids, length = found[::2] + np.int32(1), found[1::2] >> 8, found[1::2] & 0xFF
        del found
        log_p = pieces.log_p[ids]
        # Characters that are no piece are spelled in bytes.
        bare = np.ones(len(joined) + 1, bool)
        bare[self.last] = False
        bare[start[length == 1] - 1] = False
        bare = np.flatnonzero(bare)
        characters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)[bare].astype(np.int64)
        utf8 = 1 + (characters > 0x7F) + (characters > 0x7FF) + (characters > 0xFFFF)
        at = np.searchsorted(start, bare + 1)
        self.end = np.insert(start - length, at, bare)
        self.start, self.id, log_p = np.insert(start, at, bare + 1), np.insert(ids, at, -1 - characters), np.insert(log_p, at, utf8 * pieces.log_p[-1])
        del start, ids, length
        # Total weight of all ways from a node to its word's first character, by distance.
        total = np.zeros(len(joined) + 1)
        word_first = np.repeat(self.first.astype(np.int32), sizes + 1)
        distance = (self.start - word_first[self.start]).astype(np.uint16 if sizes.max(initial=0) < 1 << 16 else np.int64)
        order = np.argsort(distance, kind="stable")
        cuts = np.append(0, np.cumsum(np.bincount(distance)))
        for a, b in zip(cuts[:-1], cuts[1:]):
            own = order[a:b]
            if len(own):
                node = self.start[own]
                begins = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
                total[node[begins]] = np.logaddexp.reduceat(log_p[own] + total[self.end[own]], begins)
        #: Log-probability of an edge among those of its node.
        self.log_share = log_p + total[self.end] - total[self.start]
        self.closes = self.end == word_first[self.start]
        #: Edges of node k are edges[k] to edges[k + 1]; ``reached`` is the chance of an edge or an earlier one of its node.
        self.edges = np.append(0, np.cumsum(np.bincount(self.start, minlength=len(joined) + 1)))
        running = np.cumsum(np.exp(self.log_share))
        self.reached = running - np.append(0.0, running)[self.edges[self.start]]
        self.reached[np.append(self.start[1:] != self.start[:-1], True)] = 2.0

    def siblings(self, edge: int) -> tuple[int, int]:
        """The range of edges that leave the same node as ``edge``."""
        node = int(self.start[edge])
        return int(self.edges[node]), int(self.edges[node + 1])

    def walk(self, nodes: np.ndarray, ends: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a way from each node to its end: all edges in order, and how many each way has."""
        at, own, steps, step = nodes.copy(), np.flatnonzero(nodes != ends), [], 0
        counts = np.zeros(len(nodes), np.int64)
        while len(own):
            here = at[own]
            edge, chance = self.edges[here], uniform(seeds[own] + np.uint64(step))
            more = np.flatnonzero(self.reached[edge] < chance)
            while len(more):
                edge[more] += 1
                more = more[self.reached[edge[more]] < chance[more]]
            steps.append((own, edge))
            counts[own] += 1
            at[own] = self.end[edge]
            own, step = own[at[own] != ends[own]], step + 1
        out, offset = np.zeros(int(counts.sum()), np.int64), np.cumsum(counts) - counts
        for i, (own, edge) in enumerate(steps):
            out[offset[own] + i] = edge
        return out, counts


def uniform(seeds: np.ndarray) -> np.ndarray:
    """A number strictly between 0 and 1 for each seed."""
    return ((mix(np.asarray(seeds, np.uint64)) >> np.uint64(12)).astype(float) + 0.5) / 2**52


def _units(column: pa.Array, marks_apart: bool, block_bytes: int) -> Iterator[Block]:
    """Blocks of texts, each with a blank before it, cut into units that no piece crosses."""
    spaced = pc.binary_join_element_wise(pa.scalar(" ", column.type), column.fill_null(""), pa.scalar("", column.type))
    for block in text_blocks(spaced, block_bytes):
        data, lengths = block.data, pc.binary_length(spaced.slice(block.first, block.rows)).to_numpy(zero_copy_only=False)
        bounds = np.append(0, np.cumsum(lengths))
        previous = np.append(np.uint8(0), data[:-1])
        begins = (data == 32) & (previous != 32) | (data == 10) | (previous == 10)
        if marks_apart:
            letter = ((previous | 32) >= 97) & ((previous | 32) <= 122)
            letter[2:] |= data[:-2] == 0xC3
            begins |= ((data == 44) | (data == 46)) & letter
        begins[bounds[:-1]] = True
        block.start = np.flatnonzero(begins)
        block.end = np.append(block.start[1:], len(data))
        block.offsets = np.searchsorted(block.start, bounds)
        yield block


@dataclass
class Way:
    """One way through a text: its edges, the log-probability before each edge and of the whole.

    ``left`` and ``best`` describe the ways left behind at each edge: their joint
    log-probability and their largest sum (-inf where none are, or where an earlier
    way has them).
    """

    edges: np.ndarray
    before: np.ndarray
    log_p: float
    left: np.ndarray
    best: np.ndarray
    largest: float
    taken: dict


def _ways(lattice: Lattice, edges: np.ndarray, bounds: np.ndarray, limits: np.ndarray, seeds: np.ndarray, first: np.ndarray) -> list[Way]:
    """Ways in a row; way t leaves an earlier one before its edge ``first[t]`` and has the sum ``limits[t]``."""
    counts = np.diff(bounds)
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(edges)) - bounds[row]
    share = lattice.log_share[edges]
    running = np.append(0.0, np.cumsum(share))
    before = running[:-1] - running[bounds[row]]
    with np.errstate(divide="ignore"):
        left = before + np.log(-np.expm1(np.minimum(share, 0)))
    noise = np.log(-np.log(uniform(seeds[row] + place.astype(np.uint64))))
    best = -np.logaddexp(-limits[row], noise - left)
    best[place < first[row]] = -np.inf
    cut = bounds.tolist()
    largest = np.full(len(counts), -np.inf)
    largest[counts > 0] = np.maximum.reduceat(best, bounds[:-1][counts > 0]) if len(edges) else []
    total = (running[bounds[1:]] - running[bounds[:-1]]).tolist()
    return [Way(edges[a:b], before[a:b], p, left[a:b], best[a:b], m, {}) for a, b, p, m in zip(cut, cut[1:], total, largest.tolist())]


def segment(batches, model_file: str, samples: int, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, text) to SCHEMA."""
    pieces = vocabulary(model_file)
    names, types = zip(*(x.split() for x in SCHEMA.split(", ")))
    kinds = {"long": pa.int64(), "int": pa.int32(), "array<int>": pa.list_(pa.int32()), "double": pa.float64()}
    for batch in batches:
        keys = np.asarray(batch.column(0).cast(pa.int64()).fill_null(-1))
        for block in _units(batch.column(1), pieces.marks_apart, block_bytes):
            _, first, which = np.unique(block.hashes(), return_index=True, return_inverse=True)
            data = block.data.tobytes()
            lattice = Lattice([data[a:b].decode() for a, b in zip(block.start[first].tolist(), block.end[first].tolist())], pieces)
            nodes, ends = lattice.last[which], lattice.first[which]
            counts = np.diff(block.offsets)
            row = np.repeat(np.arange(block.rows), counts)
            own_seed = mix(keys[block.first : block.first + block.rows].view(np.uint64) + np.uint64(1))
            place = (np.arange(len(which)) - block.offsets[row]).astype(np.uint64) << np.uint64(24)
            edges, sizes = lattice.walk(nodes, ends, own_seed[row] + place)
            cuts = np.append(0, np.cumsum(sizes))[block.offsets]
            largest = -np.log(-np.log(uniform(own_seed ^ np.uint64(0x5BD1E995))))
            ways = [[way] for way in _ways(lattice, edges, cuts, largest, mix(own_seed), np.zeros(block.rows, int))]
            texts = batch.column(1).slice(block.first, block.rows)
            empty = pc.equal(pc.binary_length(texts).fill_null(0), 0).to_pylist()
            exhausted = np.zeros(block.rows, bool)
            for number in range(1, samples):
                _branch(lattice, ways, exhausted, block, nodes, ends, own_seed, number)
            out = [[] for _ in names]
            for t, mine in enumerate(ways):
                threshold = max(w.largest for w in mine)
                for k, way in enumerate(mine):
                    log_p = way.log_p
                    inclusion = -np.expm1(-np.exp(min(log_p - threshold, 700.0))) if threshold > -np.inf else 1.0
                    if empty[t] and k:
                        continue
                    values = (int(keys[block.first + t]), k, [] if empty[t] else way.edges, log_p, inclusion)
                    for column, value in zip(out, values):
                        column.append(value)
            lists = out[2]
            flat, offsets = _tokens(np.concatenate([np.asarray(x, np.int64) for x in lists]), [len(x) for x in lists], lattice, pieces)
            out[2] = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))
            yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x, kinds[t]) for x, t in zip(out, types)], list(names))


def _branch(lattice, ways, exhausted, block, nodes, ends, seeds, number) -> None:
    """Add to each text the way with the next largest sum: it leaves an earlier way at the best set left behind."""
    todo, starts, stops, salts = [], [], [], []
    draws = uniform(mix(seeds + np.uint64(number << 50))).tolist()
    noise = np.log(-np.log(uniform(mix(seeds + np.uint64(number << 50)) + np.uint64(1)))).tolist()
    for t, mine in enumerate(ways):
        way = max(mine, key=lambda w: w.largest)
        if exhausted[t] or way.largest == -np.inf:
            exhausted[t] = True
            continue
        i, limit = int(way.best.argmax()), way.largest
        # The node's edges that no way has taken from here.
        edge = int(way.edges[i])
        taken = way.taken.setdefault(i, [edge])
        left = [e for e in range(*lattice.siblings(edge)) if e not in taken]
        shares = np.exp(lattice.log_share[left])
        reached = np.cumsum(shares)
        k = min(int(np.searchsorted(reached, draws[t] * reached[-1])), len(left) - 1)
        taken.append(left[k])
        rest = float(reached[-1] - shares[k]) if len(left) > 1 else 0.0
        way.left[i] = way.before[i] + np.log(rest) if rest > 0 else -np.inf
        way.best[i] = -np.logaddexp(-limit, noise[t] - way.left[i])
        way.largest = float(way.best.max())
        # The rest of this unit, then all later units of the text.
        unit = block.offsets[t] + int(np.count_nonzero(lattice.closes[way.edges[:i]]))
        later = slice(unit + 1, block.offsets[t + 1])
        starts.append(np.append(lattice.end[left[k]], nodes[later]))
        stops.append(np.append(ends[unit], ends[later]))
        salts.append(np.full(len(starts[-1]), t))
        todo.append((t, way.edges[:i], left[k], limit))
    if not todo:
        return
    rows = np.array([x[0] for x in todo])
    sizes = np.array([len(x) for x in starts])
    own = np.concatenate(salts)
    place = np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    seed = mix(seeds + np.uint64((number << 50) + 7))
    edges, counts = lattice.walk(np.concatenate(starts), np.concatenate(stops), seed[own] + (place.astype(np.uint64) << np.uint64(24)))
    cuts = np.append(0, np.cumsum(counts))[np.append(0, np.cumsum(sizes))]
    paths = [x for (_, kept, chosen, _), a, b in zip(todo, cuts[:-1], cuts[1:]) for x in (kept, [chosen], edges[a:b])]
    first = np.array([len(x[1]) + 1 for x in todo])
    bounds = np.append(0, np.cumsum(first + np.diff(cuts)))
    limits = np.array([x[3] for x in todo])
    for t, way in zip(rows.tolist(), _ways(lattice, np.concatenate(paths).astype(np.int64), bounds, limits, mix(seed[rows]), first)):
        ways[t].append(way)


def _tokens(edges: np.ndarray, sizes: list[int], lattice: Lattice, pieces: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of ways in a row and their bounds; characters without a piece become their bytes."""
    # Each word's pieces come last to first.
    closes = np.flatnonzero(lattice.closes[edges])
    lengths = np.diff(np.append(-1, closes))
    edges = edges[np.repeat(2 * closes - lengths + 1, lengths) - np.arange(len(edges))]
    ids = lattice.id[edges]
    offsets = np.append(0, np.cumsum(sizes))
    bare = np.flatnonzero(ids < 0)
    if len(bare):
        characters, which = np.unique(ids[bare], return_inverse=True)
        spelled = [pieces.byte_id[list(chr(-1 - c).encode())] for c in characters.tolist()]
        lengths = np.ones(len(ids), np.int64)
        lengths[bare] = np.array([len(x) for x in spelled])[which]
        out = np.repeat(ids, lengths)
        place = np.cumsum(lengths) - lengths
        for k in range(4):
            longer = np.array([len(x) > k for x in spelled])[which]
            value = np.array([x[k] if len(x) > k else 0 for x in spelled])[which]
            out[place[bare[longer]] + k] = value[longer]
        return out, np.append(0, np.cumsum(lengths))[offsets]
    return ids, offsets


def decode(ids: pa.ListArray, model_file: str) -> pa.Array:
    """Texts of token id lists. The blank that encoding puts before a text is taken off."""
    spelling = vocabulary(model_file).spelling
    return pa.array([b"".join([spelling[i] for i in x])[1:].decode() if x is not None else None for x in ids.to_pylist()], pa.string())


def sampled_segmentations(documents: DataFrame, model_file: str, samples: int = SAMPLES, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Up to ``samples`` different segmentations of each text (doc_id, text), the largest sum first.

    ``inclusion`` is the chance that the way would be among the sample, given the
    largest sum left out; weights of 1 / inclusion make sums over the sample unbiased.
    An empty or null text has one segmentation without tokens. A text with fewer
    ways than asked for has all of them.
    """
    return documents.select("doc_id", "text").mapInArrow(lambda batches: segment(batches, model_file, samples, block_bytes), SCHEMA)


def segment_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document."""
    return sampled_segmentations(table(spark, data_dir, "documents"), posixpath.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
