"""Repair of conversations whose messages are missing, repeated, empty or given to the wrong speaker.

Spark orders all messages by conversation and turn, by ranges, so a conversation
of any length spreads over tasks. Each task takes the conversations that lie
within it whole. The others are cut into segments, which reduce to cost matrices
of constant size; once these are summed from the end of each conversation, its
segments are repaired in order, one at a time in memory. See speaker_edits for
the edits and their costs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.speaker_edits import (
    BEFORE_END, BLANK, BROKEN, CLOSED, END, LETTERS, NEVER, REPEATED, SOUND, SPEAKERS, least_edits, product, remaining,
)
from churnlens.llm.tables import stored

SPACE = " \t\n\v\f\r"
#: A segment's most messages, and about the most characters of messages held at once.
SEGMENT_MESSAGES = 4096
SEGMENT_CHARS = 4 << 20

RESULT = {c: "long" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")} | {"audit": "string", "repaired_sha256": "string"}
SEGMENT = {"part": "int", "place": "int", "codes": "binary", "turns": "array<long>", "roles": "array<string>", "texts": "array<string>", "costs": "array<long>"}
ARROW = {
    "int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()),
}


def _schema(conversation: str, columns: dict[str, str]) -> str:
    return ", ".join([f"conv_id {conversation}", *(f"{c} {t}" for c, t in columns.items())])


def _batch(rows: list[list], conversation: pa.DataType) -> pa.RecordBatch:
    """Rows of conv_id and the result columns, with the segment columns if they have any."""
    columns = RESULT | SEGMENT if len(rows[0]) > 1 + len(RESULT) else RESULT
    kinds = [conversation, *(ARROW[t] for t in columns.values())]
    return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], ["conv_id", *columns])


def ordered_messages(messages: DataFrame) -> DataFrame:
    """All messages in order of conversation and turn (null first), spread by ranges.

    Columns: conv_id, turn, role, text, ``code`` (speaker and first fault) and
    ``copies``, for messages that are alike in all of this. A message is repeated
    when its role and text came before; null ones count as one space. Within a
    turn, messages stand by role and text. Blank and repeated messages have no
    text here. Copies are counted before they are shuffled.
    """
    blank = F.lit(" ")
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    content, place = ["_a", "_b"], ["turn", "role", "_head", "_a", "_b"]
    rows = rows.withColumns({"_head": F.left("text", F.lit(64)), "_a": F.xxhash64("role", "text"), "_b": F.hash("text", "role")})
    rows = rows.withColumn("_blank", F.rtrim(F.col("text"), F.lit(SPACE)) == "")
    first = F.when(F.count("turn") == F.count("*"), F.min("turn")).alias("turn")
    counted = rows.groupBy("conv_id", *place, "_blank").agg(F.count("*").alias("copies"))
    firsts = counted.where("not _blank").groupBy(F.col("conv_id").alias("_conv"), *[F.col(c).alias(f"_first{c}") for c in content]).agg(first.alias("_turn"), F.sum("copies").alias("_n"))
    same = [F.col("conv_id").eqNullSafe(F.col("_conv")), *[F.col(c) == F.col(f"_first{c}") for c in content]]
    later = F.col("copies") - F.col("turn").eqNullSafe(F.col("_turn")).cast("long")
    repeated = counted.where("not _blank").join(firsts.where("_n > 1"), same).withColumn("copies", later).where("copies > 0")
    end = F.right(F.rtrim(F.col("text"), F.lit(SPACE)), F.lit(1))
    sound = rows.where("not _blank").groupBy("conv_id", "role", "text", "_head", *content).agg(first)
    columns = ["conv_id", *place]
    speaker = F.instr(F.lit("sua"), F.left("role", F.lit(1))) * (F.col("role") != "").cast("int")
    every = (
        sound.select(*columns, "text", F.lit(1).cast("long").alias("copies"), F.when(end.isin(*".!?"), SOUND).otherwise(BROKEN).alias("_fault"))
        .union(repeated.select(*columns, F.lit(None).cast("string"), "copies", F.lit(REPEATED)))
        .union(counted.where("_blank").select(*columns, F.lit(None).cast("string"), "copies", F.lit(BLANK)))
    )
    order = ["conv_id", *place, "_fault"]
    return every.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "turn", "role", "text", (speaker + 4 * F.col("_fault")).cast("int").alias("code"), "copies")


class Totals:
    """Counts, audit and digest of one conversation, over its segments in order."""

    def __init__(self) -> None:
        self.faults, self.illegal, self.cost = np.zeros(4, np.int64), 0, None
        self.speaker, self.turn, self.first, self.turns = None, None, None, 0
        self.audit, self.digest, self.empty = [], hashlib.sha256(), True

    def add(self, codes: np.ndarray, turns: list, roles: list[str], texts: list[str], edits) -> None:
        """One segment and its edits as (message, letter, state behind)."""
        codes = codes[codes != END]
        self.faults += np.bincount(codes // 4, minlength=4)[:4]
        speakers = codes % 4 if self.speaker is None else np.append(self.speaker, codes % 4)
        now, then = speakers[:-1], speakers[1:]
        self.illegal += int((~(((now == 1) & (then == 2)) | ((now == 2) & (then == 3)) | ((now == 3) & (then == 2)))).sum())
        if len(speakers):
            self.speaker = speakers[-1]
        for turn in turns:
            if turn is not None and turn != self.turn:
                self.turn, self.turns = turn, self.turns + 1
                self.first = turn if self.first is None else self.first
        out = []
        for message, letter, state in edits:
            self.audit.append(letter)
            if letter == "K":
                out.append(f"{roles[message]}:{texts[message]}")
            elif letter in ("R", "I"):
                out.append(f"{SPEAKERS[state]}:{texts[message] if letter == 'R' else ''}")
        if out:
            self.digest.update(("" if self.empty else "\n").encode() + "\n".join(out).encode())
            self.empty = False

    def row(self) -> list:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        _, blank, repeated, broken = self.faults.tolist()
        return [gaps, blank, repeated, broken, self.illegal, int(self.cost or 0), "".join(self.audit), self.digest.hexdigest()]


class Messages:
    """Messages of one conversation that follow each other in a task."""

    def __init__(self, conversation, cut: bool):
        self.conversation, self.cut, self.size = conversation, cut, 0
        self.turns, self.roles, self.texts, self.codes = [], [], [], []

    def append(self, turn: int | None, role: str, text: str | None, code: int) -> None:
        self.turns.append(turn)
        self.roles.append(role)
        self.texts.append(text)
        self.codes.append(code)
        self.size += 256 + len(text or "")

    def full(self) -> bool:
        return len(self.codes) >= SEGMENT_MESSAGES or self.size >= SEGMENT_CHARS


def _edited(groups: list[tuple[np.ndarray, int, np.ndarray]]):
    """The cost of each (codes, state before, costs behind), and its edits as (message, letter, state behind)."""
    codes = np.concatenate([g[0] for g in groups]).astype(np.int64)
    bounds = np.append(0, np.cumsum([len(g[0]) for g in groups]))
    cost, segment, message, letter, state = least_edits(codes, bounds, np.array([g[1] for g in groups]), np.array([g[2] for g in groups]))
    edits = list(zip((message - bounds[segment]).tolist(), LETTERS[letter].tolist(), state.tolist()))
    cuts = np.searchsorted(segment, np.arange(len(groups) + 1)).tolist()
    return cost, [edits[a:b] for a, b in zip(cuts, cuts[1:])]


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From a task's messages in order: results of the conversations that lie within it, segments of the others."""
    part, place, whole, now, kind = TaskContext.get().partitionId(), 0, [], None, None

    def results() -> pa.RecordBatch:
        costs, edits = _edited([(np.array([*m.codes, END]), 0, CLOSED) for m in whole])
        rows = []
        for m, cost, own in zip(whole, costs, edits):
            total = Totals()
            total.cost = cost
            total.add(np.array(m.codes), m.turns, m.roles, m.texts, own)
            rows.append([m.conversation, *total.row(), *[None] * len(SEGMENT)])
        whole.clear()
        return _batch(rows, kind)

    def segment(m: Messages) -> pa.RecordBatch:
        nonlocal place
        place += 1
        codes = np.array(m.codes)
        costs = remaining(codes, np.array([0, len(codes)]))[0].ravel().tolist()
        return _batch([[m.conversation, *[None] * len(RESULT), part, place, codes.astype(np.uint8).tobytes(), m.turns, m.roles, m.texts, costs]], kind)

    for batch in batches:
        kind = batch.schema.field(0).type
        for conversation, turn, role, text, code, copies in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None:
                # The first conversation may have begun in an earlier task.
                now = Messages(conversation, cut=True)
            elif conversation != now.conversation:
                if now.cut:
                    yield segment(now)
                else:
                    whole.append(now)
                    if sum(m.size for m in whole) >= SEGMENT_CHARS:
                        yield results()
                now = Messages(conversation, cut=False)
            for _ in range(copies):
                if now.full():
                    yield segment(now)
                    now = Messages(conversation, cut=True)
                now.append(turn, role, text, code)
    if whole:
        yield results()
    if now is not None:
        # The last one may go on in a later task.
        yield segment(now)


def _behind(segments: DataFrame) -> DataFrame:
    """Per segment of a conversation: the costs from each state behind it to the conversation's end, null for the last."""

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, costs = object(), None
        for batch in batches:
            found = []
            for key, own in zip(batch.column(0).to_pylist(), batch.column(3).to_pylist()):
                if key != conversation:
                    conversation, costs = key, None
                found.append(None if costs is None else costs.tolist())
                behind = np.full((4, 4), NEVER)
                behind[:, 0] = BEFORE_END if costs is None else costs
                costs = product(np.array(own).reshape(4, 4), behind)[:, 0]
            yield pa.record_batch([batch.column(1), batch.column(2), pa.array(found, pa.list_(pa.int64()))], ["part", "place", "behind"])

    light = segments.select("conv_id", "part", "place", "costs").repartition("conv_id").sortWithinPartitions("conv_id", F.desc("part"), F.desc("place"))
    return light.mapInArrow(sum_up, "part int, place int, behind array<long>")


def _joined(segments: DataFrame) -> DataFrame:
    """Results of the conversations that were cut: one segment after the other, each from the state that the last one left."""

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = []

        def rows() -> Iterator[dict]:
            for batch in batches:
                kinds[:] = [batch.schema.field(0).type]
                for i in range(batch.num_rows):
                    yield from batch.slice(i, 1).to_pylist()

        for conversation, own in groupby(rows(), lambda row: row["conv_id"]):
            total, state = Totals(), 0
            for row in own:
                last = row["behind"] is None
                codes = np.frombuffer(row["codes"], np.uint8).astype(np.int64)
                costs, edits = _edited([(np.append(codes, END) if last else codes, state, CLOSED if last else np.array(row["behind"]))])
                total.cost = costs[0] if total.cost is None else total.cost
                total.add(codes, row["turns"], row["roles"], row["texts"], edits[0])
                state = edits[0][-1][2]
            yield _batch([[conversation, *total.row()]], kinds[0])

    ordered = segments.join(_behind(segments), ["part", "place"]).repartition("conv_id").sortWithinPartitions("conv_id", "part", "place")
    kind = segments.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "codes", "turns", "roles", "texts", "behind").mapInArrow(repair, _schema(kind, RESULT))


def repaired(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: counts of its faults, the cheapest edits (``audit``, their cost) and a digest of the repaired messages.

    ``messages`` has conv_id, turn, role and text; other columns are not read. A
    null role or text counts as one space, null turns come first. ``gaps`` counts
    the turns missing between the first and the last, ``illegal`` the neighbours
    whose speakers may not follow each other. ``conversations`` may name more
    conv_ids to report: those without messages have zeros and empty texts. No
    messages and no conversations give no rows.
    """
    kind = messages.schema["conv_id"].dataType.simpleString()
    found = stored(ordered_messages(messages).mapInArrow(_segments, _schema(kind, RESULT | SEGMENT)), "conversation-segments")
    results = found.where("part is null").select("conv_id", *RESULT).union(_joined(found.where("part is not null")))
    if conversations is None:
        return results
    named = conversations.select(F.col("conv_id").alias("_id")).distinct()
    empty = dict(zip(RESULT, Totals().row()))
    values = [F.coalesce(F.col(c), F.lit(empty[c]).cast(t)).alias(c) for c, t in RESULT.items()]
    return named.join(results, F.col("_id").eqNullSafe(F.col("conv_id")), "full").select(F.coalesce("_id", "conv_id").alias("conv_id"), *values)
