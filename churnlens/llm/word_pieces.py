"""Byte-pair encoding of whole texts into token ids, and decoding.

For vocabularies that never join text across white space. The words of all
documents are counted; the most frequent ones are compiled with their ids into
a lexicon (see lexicon), which workers map into memory. A word outside it is
merged by the tokenizer itself, once per block of text, so ids are always those
of the tokenizer.
"""

from __future__ import annotations

import itertools
import json
import os
import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlens.llm.lexicon import Lexicon, write_lexicon
from churnlens.llm.tables import new_folder, stored, table
from churnlens.llm.words import Block, text_blocks

#: Most words of a lexicon (all of them pass through the driver once), and their longest in bytes.
LEXICON_WORDS = 50_000
LONGEST_WORD = 64
#: Bytes of text encoded at once.
TEXT_BYTES = 4 << 20
#: Token ids turned into text at once, about.
DECODED_IDS = 1 << 20

#: Each byte as the character that byte-level vocabularies write for it: itself if printable, else one from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}

#: Characters that Unicode normalisation keeps and that have a lower case of one character.
PLAIN = regex.compile("[!-~\u00a1-\u00ac\u00ae-\u012f\u0131-\u017f]+")
#: Pieces of words that a worker remembers, about.
KNOWN_PIECES = 200_000


def distinct_words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each distinct word of a block occurs first, which one each word is, and their counts."""
    _, first, which, counts = np.unique(block.hashes(), return_index=True, return_inverse=True, return_counts=True)
    return first, which, counts


def frequent_words(documents: DataFrame, most: int = LEXICON_WORDS) -> list[bytes]:
    """The words that occur most often in all texts, and more than once; ``most`` at most.

    Words whose counts differ by less than a tenth are taken or left together, so
    tasks need not send their own top words to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0), TEXT_BYTES):
                first, _, counts = distinct_words(block)
                short = block.end[first] - block.start[first] <= LONGEST_WORD
                data = block.data.tobytes()
                spans = zip(block.start[first[short]].tolist(), block.end[first[short]].tolist())
                yield pa.record_batch([pa.array([data[a:b] for a, b in spans], pa.binary()), pa.array(counts[short])], ["word", "n"])

    counted = documents.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    level = F.floor(8 * F.log2("n"))
    counted = stored(counted.where((F.col("n") > 1) & ~F.contains("word", F.lit(b"\0"))).withColumn("level", level), "word-counts")
    least, total = None, 0
    for row in counted.groupBy("level").count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > most:
            break
        least = row.level
    return [] if least is None else [bytes(r.word) for r in counted.where(F.col("level") >= least).orderBy(F.desc("n"), "word").collect()]


def compiled_lexicon(documents: DataFrame, tokenizer_file: str, most: int = LEXICON_WORDS) -> str:
    """Write the lexicon of the documents' frequent words to the shared folder; returns its path."""
    words = frequent_words(documents, most)
    found = Merger(tokenizer_file).words([w.decode() for w in words])
    return write_lexicon(dict(zip(words, found)), new_folder(documents.sparkSession, "lexicon"))


def _joined(values: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[bounds[i]:bounds[i + 1]]`` for each chosen i in a row, and where each begins (one bound more)."""
    size = np.diff(bounds)[chosen]
    begins = np.append(0, np.cumsum(size))
    return values[np.arange(begins[-1]) + np.repeat(bounds[:-1][chosen] - begins[:-1], size)], begins


class Merger:
    """The ids of single words by the tokenizer's own merges.

    Words of common Latin characters are split here, by the vocabulary's own
    pattern, into pieces that many words share, and each piece is merged once.
    All other words go through the whole tokenizer.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = regex.compile("|".join(regex.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or "(?!)")
        parts = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"]
        self.pieces = regex.compile(next(p["pattern"]["Regex"] for p in parts if p["type"] == "Split") + "|\n")
        self.known: dict[str, list[int]] = {}

    def _merged(self, pieces: set[str]) -> None:
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        merge = self.tokenizer.model.tokenize
        for piece in pieces - self.known.keys():
            written = piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_LETTERS)
            self.known[piece] = [t.id for t in merge(written)]

    def words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word; no word holds white space."""
        found = [[] if PLAIN.fullmatch(w) and not self.special.search(w) else None for w in words]
        pieces = self.pieces.findall("\n".join(w for w, own in zip(words, found) if own is not None).lower())
        self._merged(set(pieces) - {"\n"})
        known, plain = self.known, (own for own in found if own is not None)
        own = next(plain, None)
        for piece in pieces:
            if piece == "\n":
                own = next(plain)
            else:
                own += known[piece]
        return [self.tokenizer.encode(w, add_special_tokens=False).ids if own is None else own for w, own in zip(words, found)]


class Encoder:
    """Token ids of texts by a lexicon, and by the tokenizer's own merges for other words."""

    def __init__(self, tokenizer_file: str, lexicon: str):
        self.merger = Merger(tokenizer_file)
        self.lexicon = Lexicon(lexicon)

    def texts(self, column: pa.Array) -> Iterator[tuple[Block, np.ndarray, np.ndarray]]:
        """Each block of texts with all its ids and the bounds of each text's."""
        for block in text_blocks(column, TEXT_BYTES):
            first, which, _ = distinct_words(block)
            start, end = block.start[first], block.end[first]
            place = self.lexicon.find(block.data, start, end)
            unseen = np.flatnonzero(place < 0)
            data = block.data.tobytes()
            merged = self.merger.words([data[a:b].decode() for a, b in zip(start[unseen].tolist(), end[unseen].tolist())])
            # The lexicon's ids with those of the unseen words behind them.
            place[unseen] = len(self.lexicon.bounds) - 1 + np.arange(len(unseen))
            bounds = np.append(self.lexicon.bounds, self.lexicon.bounds[-1] + np.cumsum([len(x) for x in merged], dtype=np.int64))
            values = np.append(self.lexicon.ids, np.fromiter(itertools.chain.from_iterable(merged), np.int32))
            ids, begins = _joined(values, bounds, place[which])
            yield block, ids, begins[block.offsets]


def encoded(documents: DataFrame, tokenizer_file: str, lexicon: str | None = None) -> DataFrame:
    """Each document's ``doc_id`` (as it is) and ``ids``, the token ids of its whole text, without special tokens added.

    A null or empty text, or one of white space alone, has no ids. ``lexicon`` is
    a stored one; by default it is compiled from these documents. Other columns are not read.
    """
    lexicon = lexicon or compiled_lexicon(documents, tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_file, lexicon)
            for block, ids, bounds in encoder.texts(batch.column(1)):
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.record_batch([batch.column(0).slice(block.first, block.rows), lists], ["doc_id", "ids"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decoded(rows: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``: the text of each row's ``ids``, special tokens included, as the tokenizer writes it. Null ids give null.

    For vocabularies without a decoder of their own, whose tokens are joined by blanks.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = None
        for batch in batches:
            if tokens is None:
                tokenizer = Tokenizer.from_file(tokenizer_file)
                if tokenizer.decoder is not None:
                    raise ValueError(f"{tokenizer_file} has a decoder of its own")
                tokens = np.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())], object)
            lists = batch.column(batch.schema.get_field_index("ids"))
            values = np.asarray(lists.values)
            bounds, valid = np.asarray(lists.offsets), lists.is_valid().to_pylist()
            first = 0
            while first < len(lists):
                last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + DECODED_IDS, "right")) - 1)
                texts = [" ".join(tokens[values[bounds[i] : bounds[i + 1]]]) if valid[i] else None for i in range(first, min(last, len(lists)))]
                part = batch.slice(first, len(texts))
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])
                first += len(texts)

    columns = rows.drop("decoded")
    return columns.mapInArrow(decode, f"{columns.schema.toDDL()}, decoded string")


def encode_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document; returns counts and digests of its ids and of the decoded text.

    ``tokenizers`` is the folder that holds the vocabulary file, the environment's TOKENIZER_DIR by default.
    """
    vocabulary = posixpath.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Stored in between, so that encoding and decoding do not share an executor's memory.
    ids = stored(encoded(table(spark, data_dir, "documents"), vocabulary), "token-lists")
    rows = decoded(ids, vocabulary)
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
