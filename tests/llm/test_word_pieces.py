"""Byte-pair encoding by lexicon against the tokenizers library."""

import os

import numpy as np
from tokenizers import Tokenizer

from churnlens.llm import lexicon, word_pieces

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# All texts are made up for the test.
TEXTS = [
    None, "", " \n\t", "a", "The the THE theory.", "don't we'll I'D x're '", "<|endoftext|> <|ENDOFTEXT|> a<|startoftext|>b", "été été İstanbul ΣΣ σς",
    "你好， world \U0001f600\U0001f600 12345 3.14 a_b  nbsp x soft­hyphen ½²", "zero\x00byte \x00", "x" * 30_000, "word, " * 5_000, "tail　tail ŉa",
]


def test_ids_and_texts_match_the_library(spark):
    tokenizer = Tokenizer.from_file(WORDS)
    rows = spark.createDataFrame([(i, t, "z", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string, word int").repartition(3)
    ids = word_pieces.encoded(rows, WORDS)
    got = {r.doc_id: (r.ids, r.decoded) for r in word_pieces.decoded(ids, WORDS).collect()}
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    assert got == {i: (x, tokenizer.decode(x, skip_special_tokens=False)) for i, x in expected.items()}
    # A lexicon without a word changes nothing.
    bare = word_pieces.encoded(rows, WORDS, word_pieces.compiled_lexicon(rows.limit(0), WORDS))
    assert {r.doc_id: r.ids for r in bare.collect()} == expected


def test_lexicon_finds_its_words_alone_and_shares_endings(scratch):
    rng = np.random.default_rng(6)
    words = {bytes(rng.integers(97, 101, rng.integers(0, 9)).astype(np.uint8)) for _ in range(3000)}
    entries = {w: rng.integers(0, 99, rng.integers(0, 4)).tolist() for w in words if rng.random() < 0.5}
    stored = lexicon.Lexicon(lexicon.write_lexicon(entries, scratch))
    listed = [*words, b"e", b"a\0", b"aaaaaaaaaaaaaa"]
    data, end = np.frombuffer(b"".join(listed), np.uint8), np.cumsum([len(w) for w in listed])
    places = stored.find(data, end - [len(w) for w in listed], end)
    found = {w: stored.ids[stored.bounds[p] : stored.bounds[p + 1]].tolist() for w, p in zip(listed, places) if p >= 0}
    assert found == entries
    endings = {w + s: [1] for w in (b"a", b"b", b"c") for s in (b"ing", b"ed", b"s")}
    shared = lexicon.Lexicon(lexicon.write_lexicon(endings, scratch))
    # Three first letters lead to one state, from where the endings go on.
    assert len(set(shared.targets[:3].tolist())) == 1


def test_frequent_words_are_counted_over_all_texts(spark):
    rows = spark.createDataFrame([("b a b",), ("a b c",), (None,), ("B " + "y" * 99,)], "text string").repartition(4)
    assert word_pieces.frequent_words(rows, 2) == [b"b", b"a"]
