"""Personal data: direct identifiers by pattern, and the words that give them away.

Identifiers (e-mail and IP addresses, card and phone numbers) are found by
pattern and check digits. A word that shares texts with an identifier can reveal
it just as well, when it hardly occurs elsewhere. How much it reveals is measured
over the corpus: with N texts, n(t) that hold term t, n(e) that hold identifier e
and n(t, e) that hold both, the disclosure of e by t is

    log(N n(t, e) / (n(t) n(e))) / log(N / n(e)),

the share of e's information content that t conveys. From ``GENERALISE`` on a
term is replaced by a placeholder, from ``REMOVE`` on it is removed, wherever it
occurs: also in texts without the identifier. Equal texts count once in all four
numbers. A pair needs ``SUPPORT`` texts: within a single one, nothing tells a
name from any other rare word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.tables import stored, table

#: Kind and pattern. The patterns are possessive and start only where a match can first begin, so long texts take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
TERM = r"\p{L}++"
#: Terms, and e-mail addresses as a whole, so that their parts are not taken for terms.
TERM_OR_EMAIL = f"{PATTERNS['email']}|{TERM}"
SUPPORT = 2
GENERALISE, REMOVE = 0.8, 0.95
#: Revealing terms that share a place in the table in which texts look them up.
TERMS_PER_BUCKET = 4
SPAN = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: str) -> Column:
    """All matches as (start, end, value), in code points; the text between matches gives their places."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["between"])
        end = begin + F.length(pair["found"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["found"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("between"), found.alias("found"))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, add, lambda done: done["spans"])).otherwise(F.array().cast(SPAN))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}\z")
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "card":
        doubled = F.transform(
            F.split(F.reverse(digits), ""),
            lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.when(d.cast("int") > 4, 1).otherwise(0)),
        )
        return F.when(F.length(digits).between(14, 19), F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0).otherwise(False)
    return F.lit(True)


def _valid_only(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda s: _valid(kind, s["value"]))


def with_identifiers(documents: DataFrame) -> DataFrame:
    """Add an array of spans per kind, named by the kind. A null text has none."""
    text = F.coalesce("text", F.lit(""))
    telling = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    any_digit = text.rlike("[0-9]")
    for kind, pattern in PATTERNS.items():
        found = _valid_only(kind, matches(text, pattern))
        documents = documents.withColumn(kind, F.when(telling.get(kind, any_digit), found).otherwise(F.array().cast(SPAN)))
    return documents


def _merged(*spans: Column) -> Column:
    """Spans in order of start, then kind; each has start, rank, end, kind."""
    return F.array_sort(F.concat(*spans))


def _ranked(kind: str) -> Column:
    return F.transform(kind, lambda s: F.struct(s["start"], F.lit(KINDS.index(kind)).alias("rank"), s["end"], F.lit(kind).alias("kind")))


def _term_key(word: Column) -> Column:
    return F.xxhash64(F.lower(word))


def _terms(text: Column) -> Column:
    """Keys of the text's terms, each once."""
    words = F.filter(F.regexp_extract_all(text, F.lit(TERM_OR_EMAIL), F.lit(0)), lambda w: ~F.contains(w, F.lit("@")))
    return F.array_distinct(F.transform(words, _term_key))


def disclosures(documents: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Terms with the highest ``disclosure`` of any identifier, where it reaches ``GENERALISE``."""
    # One document stands for all with the same text.
    chosen = identifiers.where(F.col("text_key").isNotNull()).groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
    chosen = stored(chosen.select("doc_id"), "distinct-texts")
    # Whole texts meet only the list of further copies, which is short enough to send to them more often than that of all texts.
    copies = stored(identifiers.select("doc_id").join(chosen, "doc_id", "left_anti"), "copies")
    entity = lambda kind: F.transform(kind, lambda s: F.xxhash64(F.lit(kind), F.lower(s["value"])))
    held = identifiers.select("doc_id", F.explode(F.array_distinct(F.concat(*[entity(k) for k in KINDS]))).alias("entity"))
    held = held.join(chosen, "doc_id", "left_semi")
    # An identifier in fewer texts has no pair with enough of them.
    entities = held.groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") >= SUPPORT)
    recurring = stored(held.join(entities, "entity").groupBy("doc_id").agg(F.collect_list(F.struct("entity", "n_entity")).alias("entities")), "recurring-identifiers")
    pairs = documents.join(recurring, "doc_id").select(F.explode("entities").alias("e"), _terms(F.col("text")).alias("terms"))
    pairs = pairs.select("e.entity", "e.n_entity", F.explode("terms").alias("term"))
    together = pairs.groupBy("entity", "n_entity", "term").agg(F.count("*").alias("both")).where(F.col("both") >= SUPPORT)
    # Every task counts its own terms before the shuffle.
    texts = documents.join(copies, "doc_id", "left_anti")
    frequency = texts.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    rows = together.join(frequency, "term").join(F.broadcast(chosen.agg(F.count("*").alias("n"))))
    information = F.log(F.col("n") / F.col("n_entity"))
    share = F.log(F.col("n") * F.col("both") / (F.col("n_term") * F.col("n_entity"))) / information
    rows = rows.select("term", F.when(information > 0, share).otherwise(0.0).alias("disclosure"))
    return rows.where(F.col("disclosure") >= GENERALISE).groupBy("term").agg(F.max("disclosure").alias("disclosure"))


def _buckets(telling: DataFrame) -> Column:
    """The terms of ``telling`` as one value to look them up in: an array of small maps from term to whether it is removed."""
    n = telling.count() // TERMS_PER_BUCKET + 1
    secret = (F.col("disclosure") >= REMOVE).alias("secret")
    filled = telling.groupBy(F.pmod("term", F.lit(n)).alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("term", secret))).alias("terms"))
    every = telling.sparkSession.range(n).join(filled, "id", "left")
    in_order = F.array_sort(F.collect_list(F.struct("id", "terms")), lambda a, b: (a["id"] - b["id"]).cast("int"))
    return every.agg(F.transform(in_order, lambda bucket: bucket["terms"])).scalar()


def with_occurrences(documents: DataFrame, telling: DataFrame) -> DataFrame:
    """Add ``terms``, the spans of all occurrences of terms of ``telling``, null if there are none.

    Texts stay where they are, however many terms there are: each looks its own up.
    """
    text = F.col("text")
    found, between = F.regexp_extract_all(text, F.lit(TERM_OR_EMAIL), F.lit(0)), F.split(text, TERM_OR_EMAIL, -1)
    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("between"), found.alias("found"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>").alias("spans"))

    def look_up(buckets: Column) -> Column:
        def secret(term: Column) -> Column:
            return buckets[F.pmod(term, F.size(buckets)).cast("int")][term]

        def add(done: Column, pair: Column) -> Column:
            begin = done["at"] + F.length(pair["between"])
            end = begin + F.length(pair["found"])
            removed = F.when(~F.contains(pair["found"], F.lit("@")), secret(_term_key(pair["found"])))
            kind = F.when(removed, "secret").otherwise("term")
            span = F.struct(begin.alias("start"), F.lit(len(KINDS)).alias("rank"), end.alias("end"), kind.alias("kind"))
            # Most words reveal nothing and leave the array as it is.
            return F.struct(end.alias("at"), F.when(removed.isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span))).alias("spans"))

        return F.when(F.exists(_terms(text), lambda term: secret(term).isNotNull()), F.aggregate(pairs, start, add, lambda done: done["spans"]))

    # A function of array elements can't hold a subquery, but is handed its value as an element.
    known = documents.withColumn("_buckets", _buckets(telling))
    return known.select(*documents.columns, F.transform(F.array("_buckets"), look_up)[0].alias("terms"))


def with_spans(documents: DataFrame) -> DataFrame:
    """Add the identifiers of each kind, and ``terms`` (start, rank, end, kind) that reveal them."""
    text_key = F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_key")
    own = documents.select("doc_id", "text")
    identifiers = stored(with_identifiers(own).select("doc_id", *KINDS, text_key), "identifiers")
    telling = stored(disclosures(own, identifiers), "disclosures")
    return with_identifiers(with_occurrences(documents, telling))


def found_spans(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, the identifiers of each kind, and ``terms`` (start, rank, end, kind) that reveal them.

    ``documents`` has doc_id (unique) and text. Kinds of terms are ``term`` (to be
    generalised) and ``secret`` (to be removed).
    """
    return with_spans(documents.select("doc_id", "text")).select("doc_id", *KINDS, "terms")


def sanitised(documents: DataFrame) -> DataFrame:
    """The documents with identifiers and revealing terms replaced or removed; other columns stay as they are."""
    spans = with_spans(documents.select("doc_id", "text", F.struct(*documents.columns).alias("_row")))
    every = _merged(*[_ranked(k) for k in KINDS], F.coalesce("terms", F.array()))

    def cover(done: Column, s: Column) -> Column:
        """Append the text since the last span and this span's stand-in; a span inside an earlier one adds nothing."""
        stand_in = F.when(s["kind"] == "secret", "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        more = F.concat(F.substring("text", done["at"] + 1, s["start"] - done["at"]), stand_in)
        return F.when(s["start"] < done["at"], F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["parts"].alias("parts"))).otherwise(
            F.struct(s["end"].alias("at"), F.concat(done["parts"], F.array(more)).alias("parts"))
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    text = F.aggregate("_spans", start, cover, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring("text", done["at"] + 1, F.length("text"))))
    clean = F.when(F.size("_spans") > 0, text).otherwise(F.col("text"))
    return spans.withColumn("_spans", every).select(*[clean.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in documents.columns])


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts of each kind of identifier, a digest of their places, and all spans as text."""
    spans = found_spans(table(spark, data_dir, "documents"))
    written = lambda x: F.array_join(F.transform(x, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = [_ranked(k) for k in KINDS]
    return spans.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(written(_merged(*base)), 256).alias("base_sha256"),
        written(_merged(*base, F.coalesce("terms", F.array()))).alias("spans"),
    )
