"""Corpus operators against brute force, exact round trips and odd rows."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from churnlens.llm import decontaminate, language, ngram_join, quality, sanitize, segmentation, sharding, simple8b, token_files, toxicity, warc
from churnlens.llm.words import text_blocks

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
WORDS = os.path.join(TOKENIZERS, "word_bpe_49k.json")
# All texts, addresses and numbers here are made up for the tests.
LONG = " ".join(f"w{i % 97}x{i % 31}" for i in range(30_000))
ODD = [None, "", " \n\t", "a", "one two", "One  two", "é 😀 ▁ x", LONG, LONG, "a b a b a b a b\na b\na b"]


def documents(spark, texts, source="h"):
    """Documents with an extra column whose name operators use themselves."""
    rows = [(i, t, "en", source, None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, n int")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_similar_texts_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = [f"t{i}" for i in range(120)]
    texts = list(ODD)
    for _ in range(60):
        copy = list(base)
        for i in rng.integers(0, 120, rng.integers(0, 6)):
            copy[i] = f"new{rng.integers(0, 9)}"
        texts.append(" ".join(copy))
    sets = [frozenset(tuple(w[i : i + 5]) for i in range(len(w) - 4)) if len(w) > 4 else frozenset([tuple(w)] if w else []) for w in (words((t or "").lower()) for t in texts)]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_texts(documents(spark, texts)).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_more_texts_do_not_make_more_equal_codes():
    for size in (1e8, 1e9, 6e9, 3e10):
        parts, filter_bits = ngram_join._sizes(size)
        # Unrelated texts keep apart: few n-grams have another's code, and at most so many stand on one bit of the filter.
        assert size / 6 < 0.01 * 2 ** (ngram_join.CODE_BITS + parts)
        assert size / 6 <= 5 * 2**filter_bits
    hashes = np.random.default_rng(1).integers(0, 1 << 52, 1000, dtype=np.uint64)
    assert ((ngram_join._codes(hashes, 8) >> np.uint64(32)) == hashes >> np.uint64(44)).all()


def test_groups_of_the_same_texts_are_compared_once(spark):
    groups = {1: "ab", 2: "ab", 3: "abc", 4: "cd", 5: "bc", 6: "abc"}
    root = {"a": 1, "b": 2, "c": 2, "d": 2}
    rows = [(g, ord(c), root[c]) for g, members in groups.items() for c in members]
    got = ngram_join.groups_apart(spark.createDataFrame(rows, "ngram long, class long, root long"))
    assert sorted(r.ngram for r in got.collect()) == [1, 3]


def test_possible_pairs_hold_all_similar_ones_across_components():
    rng = np.random.default_rng(3)
    base = np.unique(rng.integers(0, 1 << 52, 600, dtype=np.uint64))
    sets = [np.unique(np.append(base[rng.random(len(base)) < rng.choice([0.45, 0.85, 0.97])], rng.integers(0, 1 << 52, 9, dtype=np.uint64))) for _ in range(40)]
    root = [0] * 25 + [1] * 5 + list(range(30, 40))
    rows = pa.table({"class": range(40), "root": root, "n": [len(s) for s in sets], "cells": pa.array([ngram_join._cells(s) for s in sets], pa.binary())})
    found = ngram_join._possible(rows).to_pylist()
    similar = {(i, j) for j in range(40) for i in range(j) if root[i] != root[j] and 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))}
    assert similar and similar <= {(r["a"], r["b"]) for r in found}
    assert all(root[r["a"]] != root[r["b"]] for r in found)


def test_shards_are_gapless_and_equal(spark):
    for n in (0, 1, 15, 1000):
        rows = spark.range(n).withColumn("shard_key", F.col("id") % 3)
        got = sharding.shuffled_shards(rows, ["shard_key", "id"], 16, seed=3).collect()
        slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(16)}
        assert all(v == list(range(len(v))) for v in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
        assert len(got) == n
        assert sorted(map(tuple, got)) == sorted(map(tuple, sharding.shuffled_shards(rows.repartition(5), ["shard_key", "id"], 16, seed=3).collect()))


def test_quality_statistics_match_brute_force(spark):
    got = {r.doc_id: r for r in quality.judged(documents(spark, ODD)).collect()}
    for i, text in enumerate(ODD):
        w = words(text)
        seen = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        covered = {k + j for k in range(len(w) - 2) if seen[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))


def test_boilerplate_lines_go_and_copies_stay(spark):
    own = lambda i: " ".join(chr(97 + i) + chr(97 + k // 10) + chr(97 + k % 10) for k in range(60))
    texts = [f"{own(i)}\nAll rights reserved 2024." for i in range(12)] + [own(20)] * 12
    kept = quality.without_rejected(documents(spark, texts), line_limit=5).collect()
    assert sorted(r.doc_id for r in kept) == list(range(24))
    assert not any("rights" in r.text for r in kept)


def test_a_line_of_unrelated_documents_goes(spark):
    rng = np.random.default_rng(11)
    common = "the of and to in a is that it for you was with on as are this be at by".split()
    shared = "read our terms and the privacy notice before you use this site"
    texts = []
    for i in range(150):
        own = [common[k] if k < 20 else f"own{i}x{k}" for k in rng.integers(0, 60, 80)]
        texts.append(" ".join(own) + "\n" + shared)
    copied = " ".join(f"copied{i}" for i in range(80)) + "\nand its last line"
    kept = {r.doc_id: r.text for r in quality.without_rejected(documents(spark, texts + [copied] * 150)).collect()}
    assert kept == {i: t.removesuffix("\n" + shared) for i, t in enumerate(texts)} | {150 + i: copied for i in range(150)}


def test_pages_of_common_lines_go_and_one_near_copy_stays(spark):
    lines = "\n".join(" ".join(f"{w}{chr(97 + i % 26)}{chr(97 + i // 26)}" for w in ("common", "line", "of", "every", "page")) for i in range(40))
    pages = [f"{lines}\n" + " ".join(f"own{i}x{k}" for k in range(25)) for i in range(300)]
    article = [f"paragraph {chr(97 + i)} " + " ".join(f"{chr(97 + i)}word{chr(97 + k)}" for k in range(20)) for i in range(20)]
    copies = ["\n".join([*article[:i % 20], f"changed {'i' * i}", *article[i % 20 + 1 :]]) for i in range(150)]
    plain = " ".join(f"alone{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(80))
    rows = documents(spark, pages + copies + [plain + "\n" + lines.split("\n")[0]]).withColumn("boilerplate", F.lit("a column of the documents"))
    kept = {r.doc_id: r.text for r in quality.without_rejected(rows).collect()}
    # One text of each group keeps the lines that all its texts share.
    assert sum(i < 300 for i in kept) == sum(300 <= i < 450 for i in kept) == 1
    assert all(text == (pages + copies)[i] for i, text in kept.items() if i < 450)
    assert kept[450] == plain


def test_verdict_columns_match_brute_force(spark):
    for i, r in {r.doc_id: r for r in quality.judged(documents(spark, ODD)).collect()}.items():
        w = words(ODD[i])
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in "".join(w))
        assert r.base_failed == (len(w) < 50 or 100 * r.n_repeat_words > 50 * len(w)) and r.kept == (not r.base_failed)


def test_identifiers_and_revealing_words(spark):
    plain = [f"nothing special about number {i} here" for i in range(40)]
    telling = [f"report {i} by Zanzibari at z.key@mail.example.com about things {i}" for i in range(4)]
    odd = ["1.2.3.4.5.6.7.8 256.1.1.1", "a@b.c_d@e.f", "4111 1111 1111 1111 +1 (555) 010-0100-", None, ""]
    rows = documents(spark, telling + plain + odd)
    got = {r.doc_id: r for r in sanitize.found_spans(rows).collect()}
    assert [(s.start, s.end) for s in got[44].ip] == [(0, 7), (8, 15)]
    assert [s.value for s in got[45].email] == ["a@b.c", "_d@e.f"]
    assert (len(got[46].card), len(got[46].phone), len(got[47].email)) == (1, 1, 0)
    clean = {r.doc_id: r.text for r in sanitize.sanitised(rows).collect()}
    assert "[EMAIL]" in clean[0] and "Zanzibari" not in clean[0]
    assert clean[10] == plain[6] and clean[47] is None


def test_copies_do_not_hide_a_revealing_word(spark):
    telling = [f"report {i} by Zanzibari at z.key@mail.example.com" for i in range(3)]
    rows = documents(spark, telling + [telling[0]] * 200 + [f"nothing special about number {i} here" for i in range(300)])
    clean = {r.doc_id: r.text for r in sanitize.sanitised(rows).collect()}
    assert not any("Zanzibari" in t for t in clean.values())
    assert clean[250] == "nothing special about number 47 here"


def test_short_names_beside_rare_identifiers_go(spark):
    telling = ["ask Kim about parts, k.lee@mail.example.com", "bills go to Kim: k.lee@mail.example.com"]
    rows = documents(spark, telling + [f"ask about parts, bills go to number {i}" for i in range(300)])
    clean = {r.doc_id: r.text for r in sanitize.sanitised(rows).collect()}
    assert clean[0] == "ask  about parts, [EMAIL]" and clean[1] == "bills go to : [EMAIL]"
    assert clean[2] == "ask about parts, bills go to number 0"


def test_revealing_words_go_wherever_they_occur(spark):
    filler = "plain words that stand in every text of this corpus " * 3
    telling = [f"Zanzibari wrote part {i}. {filler}Write to z.key@mail.example.com. {filler}Yours, ZANZIBARI" for i in range(6)]
    alone = "Yesterday Zanzibari sent an example by mail"
    rows = documents(spark, telling + [alone] + [f"{filler}{i}" for i in range(300)])
    clean = {r.doc_id: r.text for r in sanitize.sanitised(rows).collect()}
    assert not any("zanzibari" in t.lower() for t in clean.values())
    assert clean[6] == alone.replace("Zanzibari", "") and clean[7] == f"{filler}0"


def test_texts_stay_in_place_however_long_the_list_of_revealing_words(spark, capsys):
    # Names and addresses are made up for the test.
    names = ["".join(chr(97 + int(d)) for d in f"{i:03d}") + "son" for i in range(60)]
    telling = [f"{part} {n.title()} at {n}@mail.example.com" for n in names for part in ("ask", "pay")]
    rows = documents(spark, telling + [f"ask or pay at number {i}" for i in range(600)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        clean = sanitize.sanitised(rows)
        clean.explain()
        got = {r.doc_id: r.text for r in clean.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(doc_id" not in capsys.readouterr().out
    assert all(got[i] == f"{('ask', 'pay')[i % 2]}  at [EMAIL]" for i in range(120))
    assert got[120] == "ask or pay at number 0"


def test_changed_numbers_and_names_still_match(spark):
    item = "A train leaves Boston and returns from Boston at 40 km per hour after 3 hours of waiting at the station"
    changed = item.replace("Boston", "Madrid").replace("40", "75")
    inconsistent = item.replace("Boston", "Madrid", 1)
    bench = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    texts = ["intro words here. " + item, "before this. " + changed, "something else entirely " * 9, None, "", inconsistent]
    got = {r.doc_id: r["items"] for r in decontaminate.contaminated(documents(spark, texts), bench, 0.9).collect()}
    assert got == {0: [7], 1: [7]}


def test_other_names_at_the_start_of_sentences_and_short_items_match(spark):
    item = "Tom has 5 apples. Mary has 7 pears. How many pieces of fruit do Tom and Mary have?"
    changed = item.replace("Tom", "Ravi").replace("Mary", "Ines").replace("5", "12")
    bench = spark.createDataFrame([(1, item), (2, "What is seven times six?"), (3, "")], "item_id long, text string")
    texts = [changed, "Well: what is seven times six? Nobody knows.", "What is seven times nine? What is six?"]
    got = {r.doc_id: r["items"] for r in decontaminate.contaminated(documents(spark, texts), bench, 0.9).collect()}
    assert got == {0: [1], 1: [2]}


def test_archives_round_trip(spark):
    html = ["x" * 99, "x" * 99, "é" * 60, "é" * 60, "é" * 60, None, "", "WARC/1.1\r\n\r\n" * 20]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://a.example/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    index = warc.write_archives(pages.repartition(3))
    first = {}
    want = {}
    for i, h in enumerate(html):
        data = (h or "").encode()
        root = first.setdefault(data, i) if len(data) >= 100 else i
        want[i] = (len(data), hashlib.sha256(data).hexdigest(), "response" if root == i else "revisit", None if root == i else root)
    assert {r[0]: tuple(r)[1:] for r in warc.read_archives(index).collect()} == want
    for r in index.where("page_id in (2, 7)").collect():
        assert warc.read_record(r.bundle, r.frame, r.offset)[1] == html[r.page_id].encode()


@pytest.mark.parametrize("limit", [2, 60, 2**17, 2**40, 2**64 - 1])
def test_packed_numbers_round_trip(limit):
    rng = np.random.default_rng(1)
    for n in (0, 1, 255, 256, 257, 3000):
        numbers = rng.integers(0, limit, n, dtype=np.uint64)
        numbers[rng.random(n) < 0.3] &= np.uint64(1)
        packed, blocks = simple8b.pack(numbers)
        assert (simple8b.unpack(packed, blocks, n) == numbers).all()


def test_token_files_hold_the_tokenizers_ids(spark):
    texts = ODD + ["Don't STOP it's <|endoftext|>x", "12,5 ẞ İ naïve, CAFÉ."]
    tokenizer = Tokenizer.from_file(WORDS)
    files = token_files.write_token_files(documents(spark, texts).repartition(4), WORDS, end_id=1)
    got = {k: ids.tolist() for f in files.collect() for k, ids in token_files.read_documents(f.path)}
    assert got == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}


def test_token_digests_match_brute_force(spark):
    # Special tokens count only as they are written; both spellings stand in one block.
    texts = ["a <|endoftext|> b", "a <|ENDOFTEXT|> b", None, "x<|EndOfText|><|endoftext|>", *ODD]
    tokenizer, start = Tokenizer.from_file(WORDS), 0
    files = token_files.write_token_files(documents(spark, texts).coalesce(1), WORDS, end_id=1)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.token_digests(files).collect()}
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_segmentations_are_distinct_exact_and_follow_their_probability():
    texts = ODD + ["then a"] * 4000
    batch = pa.record_batch([pa.array(range(len(texts)), pa.int64()), pa.array(texts)], ["doc_id", "text"])
    model, first, chance = SentencePieceProcessor(model_file=PIECES), Counter(), {}
    seen = set()
    for part in segmentation.segment([batch], PIECES, 2):
        for row, text in zip(part.to_pylist(), segmentation.decode(part.column("ids"), PIECES).to_pylist()):
            ids = tuple(row["ids"])
            assert text == (texts[row["doc_id"]] or "") and (row["doc_id"], ids) not in seen
            seen.add((row["doc_id"], ids))
            if row["doc_id"] >= len(ODD) and row["sample"] == 0:
                first[ids] += 1
                chance[ids] = np.exp(row["log_probability"])
    assert model.decode(list(max(first, key=first.get))) == "then a"
    assert all(abs(n / 4000 - chance[k]) < 0.02 for k, n in first.items())


def test_toxic_words_are_learned(spark):
    rng = np.random.default_rng(2)
    plain = [f"p{i}" for i in range(60)]
    texts = [" ".join(rng.choice(plain, 80)) for _ in range(600)]
    toxic = [i % 5 == 0 for i in range(600)]
    for i in np.flatnonzero(toxic):
        w = texts[i].split()
        for k in rng.integers(0, 80, 3):
            w[k] = rng.choice(["zounds", "blast"])
        texts[i] = " ".join(w)
    labels = spark.createDataFrame([(i, int(toxic[i])) for i in range(400)], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.toxicity(documents(spark, texts + [None, ""]), labels).collect()}
    held_out = range(400, 600)
    assert sum(got[i] == toxic[i] for i in held_out) >= 190 and len(got) == 602
    assert {r.score for r in toxicity.toxicity(documents(spark, ["a", None]), labels.limit(0)).collect()} == {0.0}


def test_word_evidence_matches_brute_force(spark):
    rng = np.random.default_rng(8)
    # Few words, so that many pairs have more contexts than the discount; the last texts repeat one passage.
    texts = [" ".join(rng.choice(list("abcdef"), 12)) + "!" for _ in range(40)] + ["c, f (A) b"] * 9
    toxic = [i % 3 == 0 for i in range(len(texts))]
    corpus = documents(spark, texts + ["a a a x", None, ""])
    labelled = spark.createDataFrame([(int(y), t) for y, t in zip(toxic, texts)], "toxic int, text string")
    evidence = toxicity.fit_evidence(labelled, corpus)

    split = lambda text: re.findall("[a-z]", (text or "").lower())
    runs = {(y, *run) for y, t in zip(toxic, texts) for run in zip(["", "", *split(t)], ["", *split(t)], split(t))}
    pairs = {y: Counter(run[2:] for run in runs if run[0] == y) for y in (False, True)}
    types = {y: Counter(word for _, word in pairs[y]) for y in pairs}
    occurs = Counter(w for t in texts + ["a a a x"] for w in split(t))
    off = toxicity.DISCOUNT
    kinds = sum(sum(types[y].values()) for y in types)
    weight = sum(min(n, off) for y in types for n in types[y].values()) / kinds
    single = lambda y, w: max(types[y][w] - off, 0) / sum(types[y].values()) + weight * occurs[w] / sum(occurs.values())

    def paired(y, before, w):
        own = {c: [n for (b, _), n in pairs[c].items() if b == before] for c in pairs}
        freed = sum(min(n, off) for c in own for n in own[c]) / sum(map(sum, own.values()))
        return max(pairs[y][before, w] - off, 0) / max(sum(own[y]), 1) + freed * single(y, w)

    text = "a b c d e f a c e b d f b a d c f e x"
    block = next(text_blocks(pa.array([text])))
    got = evidence.of(block.hashes(lower=True), block.offsets[:1])
    seen = pairs[False].keys() | pairs[True].keys()
    value = lambda b, w: paired(True, b, w) / paired(False, b, w) if (b, w) in seen else single(True, w) / single(False, w)
    assert got == pytest.approx([np.log(value(b, w)) for b, w in zip(["", *split(text)], split(text))])


def test_language_of_pages(spark):
    samples = {"en": "the house and the garden with that thing", "de": "der garten und das haus mit dem ding"}
    docs = spark.createDataFrame([(i, samples[x] + f" {i}", x) for i, x in enumerate(["en", "de"] * 20)], "doc_id long, text string, lang string")
    pages = [(i, f"http://{x}.example.org/a", f"<html lang={x}><p>{samples[x]}</p></html>") for i, x in enumerate(["en", "de"] * 10)]
    pages += [(90, "http://de.example.org/b", "<p></p>"), (91, None, None)]
    got = {r.page_id: r.lang for r in language.identified(spark.createDataFrame(pages, "page_id long, url string, html string"), docs).collect()}
    assert all(got[i] == x for i, x in enumerate(["en", "de"] * 10))
    assert got[90] == "de" and got[91] in samples


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    bench = spark.createDataFrame([], "item_id long, text string")
    for rows in (
        ngram_join.similar_texts(none), quality.judged(none), sanitize.found_spans(none), decontaminate.contaminated(none, bench),
        token_files.token_digests(token_files.write_token_files(none, WORDS, 1)), warc.read_archives(warc.write_archives(pages)),
        segmentation.sampled_segmentations(none, PIECES), language.identified(pages, none),
    ):
        assert rows.count() == 0
