"""Token ids of a corpus as compact binary files, in document order.

A file holds the ids of consecutive documents as one sequence:

    8 bytes   magic
    words     64-bit words, little-endian, coded in blocks (see simple8b)
    index     per document: id (int64), number of token ids (int64); per block: words (int32)
    footer    documents, blocks, token ids (int64 each), magic

The index gives each block's offset, so a reader can decode any part, and
several blocks at once.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import posixpath
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlens.llm.files import create, open_file
from churnlens.llm.simple8b import BLOCK, pack, unpack
from churnlens.llm.tables import new_folder, stored, table
from churnlens.llm.words import text_blocks

MAGIC = b"TOKIDS01"
#: Numbers coded or decoded at once.
PIECE = 256 * BLOCK
TEXT_BYTES = 16 << 20


#: Each byte as the character that byte-level vocabularies write for it: itself if printable, else one from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTERS = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}


class WordEncoder:
    """Token ids of texts, for lower-casing byte-level vocabularies that never join text across white space.

    A block's distinct words are encoded once each, and the texts put together
    from them. Words of Latin letters, with a comma or full stop at most, need no
    further splitting and go straight to the vocabulary's model.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        special = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(special) or b"(?!)", re.IGNORECASE)
        self.marks = {"": [], ".": self._whole("."), ",": self._whole(",")}

    def _whole(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def word(self, word: str) -> list[int]:
        letters, mark = (word[:-1], word[-1]) if word[-1] in ".," else (word, "")
        if letters.isascii():
            if letters.isalpha():
                return [t.id for t in self.model.tokenize(letters.lower())] + self.marks[mark]
        elif letters.isalpha() and max(letters) < "\u0180" and "\u0130" not in letters:
            written = letters.lower().encode().decode("latin-1").translate(_BYTE_LETTERS)
            return [t.id for t in self.model.tokenize(written)] + self.marks[mark]
        return self._whole(word)

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids in a row, and where each word's begin (one more bound than words)."""
        found = [self.word(w) for w in words]
        bounds = np.append(0, np.cumsum([len(ids) for ids in found], dtype=np.int64))
        return np.fromiter(itertools.chain.from_iterable(found), np.uint32, int(bounds[-1])), bounds

    def texts(self, column: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each block of texts: the ids of all, each text closed by ``end_id``, and their counts."""
        for block in text_blocks(column, TEXT_BYTES):
            data, hashes = block.data.tobytes(), block.hashes(lower=True)
            # Special tokens are found as they are written, in any other case they are ordinary text.
            for match in self.special.finditer(data):
                word = int(np.searchsorted(block.start, match.start(), "right")) - 1
                written = data[block.start[word] : block.end[word]]
                hashes[word] = int.from_bytes(hashlib.blake2b(written, digest_size=8).digest(), "little")
            _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            words = [data[a:b].decode() for a, b in zip(block.start[first].tolist(), block.end[first].tolist())]
            ids, bounds = self.words(words) if words else (np.zeros(0, np.uint32), np.zeros(1, np.int64))
            # The end of a text is one more word.
            ids, bounds = np.append(ids, np.uint32(end_id)), np.append(bounds, len(ids) + 1)
            which = np.insert(which, block.offsets[1:], len(bounds) - 2)
            size = np.diff(bounds)[which]
            begins = np.cumsum(size) - size
            source = np.arange(int(size.sum())) + np.repeat(bounds[which] - begins, size)
            ends = block.offsets[1:] + np.arange(1, block.rows + 1)
            yield ids[source], np.diff(np.append(0, np.append(begins, len(source))[ends]))


def write_task(batches: Iterator[pa.RecordBatch], folder: str, tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Write one file from a task's documents (doc_id, text); yields its place in the order, path and totals."""
    encoder, keys, counts, block_words = None, [], [], []
    left, total = np.zeros(0, np.uint32), 0
    out = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if out is None:
            path, out = create(folder, ".tokens")
            out.write(MAGIC)
            encoder = WordEncoder(tokenizer_file)
        keys.append(np.asarray(batch.column(0).cast(pa.int64())))
        for ids, sizes in encoder.texts(batch.column(1), end_id):
            counts.append(sizes)
            total += len(ids)
            left = np.append(left, ids)
            while len(left) >= PIECE:
                words, per_block = pack(left[:PIECE])
                out.write(words.astype("<u8").tobytes())
                block_words.append(per_block)
                left = left[PIECE:]
    if out is None:
        return
    words, per_block = pack(left)
    out.write(words.astype("<u8").tobytes())
    block_words = np.concatenate([*block_words, per_block])
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    out.write(keys.astype("<i8").tobytes() + counts.astype("<i8").tobytes() + block_words.astype("<i4").tobytes())
    out.write(np.array([len(keys), len(block_words), total], "<i8").tobytes() + MAGIC)
    out.close()
    row = {"part": [TaskContext.get().partitionId()], "path": [path], "n_ids": [total]}
    yield pa.RecordBatch.from_pydict(row, pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_ids", pa.int64())]))


def read_documents(path: str) -> Iterator[tuple[int, np.ndarray]]:
    """Each document of a file with its token ids, in order."""
    with open_file(path) as file:
        size = file.size()
        file.seek(size - 32)
        documents, blocks, total = np.frombuffer(file.read(24), "<i8").tolist()
        if file.read(8) != MAGIC:
            raise ValueError(f"{path} is not a complete token file")
        file.seek(size - 32 - 16 * documents - 4 * blocks)
        keys, counts = np.frombuffer(file.read(16 * documents), "<i8").reshape(2, documents)
        block_words = np.frombuffer(file.read(4 * blocks), "<i4").astype(np.int64)
        file.seek(len(MAGIC))
        held, block, document = np.zeros(0, np.uint32), 0, 0
        while document < documents:
            per_block = block_words[block : block + PIECE // BLOCK]
            if len(per_block):
                numbers = min(PIECE, total - block * BLOCK)
                words = np.frombuffer(file.read(8 * int(per_block.sum())), "<u8")
                held = np.append(held, unpack(words, per_block, numbers).astype(np.uint32))
                block += len(per_block)
            ends = np.cumsum(counts[document:])
            ready = int(np.searchsorted(ends, len(held), "right"))
            for k in range(ready):
                yield int(keys[document + k]), held[ends[k] - counts[document + k] : ends[k]]
            held = held[ends[ready - 1] if ready else 0 :]
            document += ready


def write_token_files(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode whole texts and write them in ascending doc_id order.

    A null text is empty and has the end id alone. Returns one row per file, in
    the files' order by ``part``: path, n_ids and ``start``, the ids in all earlier files.
    """
    folder = new_folder(documents.sparkSession, "token-ids")
    rows = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(rows.mapInArrow(lambda batches: write_task(batches, folder, tokenizer_file, end_id), "part int, path string, n_ids long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def token_digests(files: DataFrame) -> DataFrame:
    """Per document of the files: doc_id, start in the whole sequence, n_tokens and the ids' CRC-32."""

    def read(batches):
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = []
                for key, ids in read_documents(path):
                    rows.append((key, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], schema=schema)

    spread = files.select("path", "start").repartition(max(files.count(), 1), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenise_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids as binary files, read them back and digest each document.

    ``tokenizers`` is the folder that holds the vocabulary file, the environment's TOKENIZER_DIR by default.
    """
    vocabulary = posixpath.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(write_token_files(table(spark, data_dir, "documents"), vocabulary, end_id=1))
