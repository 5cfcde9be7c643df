"""Repair of conversations whose turns do not alternate.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn.  Each conversation is aligned to every such string of roles by the
Wagner-Fischer table of edit costs:

====  =================  =======================================================
Edit  Cost               Meaning
====  =================  =======================================================
``D``  3                 delete a turn; blank and repeated ones must go
``I``  2                 insert an empty turn of the user or the assistant
``K``  0                 keep a turn
``R``  2                 give a turn the role of user or assistant
====  =================  =======================================================

A turn that stays though it is cut off costs 1 more.  All strings of user-assistant pairs are
endings of the longest one, so one table, filled from the last turn backwards, has
the costs of all lengths.  Following Ukkonen, only a band of it is filled: the first,
narrow band gives a cost that can be reached, and that cost says how wide the band must be to hold
every cheapest alignment.  Of several, the edits that come first in ASCII order win.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.context import ship_package, stored

DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
OUT_OF_BAND = 1 << 29
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
#: Initials of the roles of two turns that may follow each other.
LEGAL = ("su", "ua", "au")


class AlignmentTable:
    """Costs of aligning the turns from each one on to the last ``r`` roles of user-assistant pairs.

    ``codes`` has a letter per turn: the initial of its role, ``x`` for other roles, in upper
    case if the turn is cut off, or ``d`` if it must go.  Row i holds ``r`` from ``width`` below to
    ``width`` above the number of turns that may stay.  Of a long conversation only every so
    many rows are kept, and those between are filled again when they are read.
    """

    def __init__(self, codes: str, width: int):
        self.codes, self.width = codes, width
        self.stay = np.cumsum([code != "d" for code in reversed(codes)], dtype=np.int64)[::-1].tolist() + [0]
        self.every = isqrt(len(codes)) + 1
        self.column = np.arange(2 * width + 1)
        last = self.column - width
        row = np.where(last >= 0, INSERT * last, OUT_OF_BAND)
        self.kept = {len(codes): row}
        #: For each system turn that may stay, the least cost after it and the lengths that have it.
        self.after_system: dict[int, tuple[int, list[int]]] = {}
        for i in range(len(codes) - 1, -1, -1):
            if codes[i] in "sS":
                self.after_system[i] = self.cheapest(i + 1, row, least=2)
            row = self.above(i, row)
            if i % self.every == 0:
                self.kept[i] = row
        self.first, self.block = row, {}

    def above(self, i: int, below: np.ndarray) -> np.ndarray:
        """Row i from row i + 1."""
        if self.codes[i] == "d":
            row = below + DELETE
        else:
            role, cut_off = self.codes[i].lower(), CUT_OFF * self.codes[i].isupper()
            odd = (self.column + self.stay[i] - self.width) % 2 == 1  # an odd rest begins with the assistant
            row = below + cut_off + REROLE * np.where(odd, role != "a", role != "u")
            row[:-1] = np.minimum(row[:-1], below[1:] + DELETE)
        return np.minimum(np.minimum.accumulate(row - INSERT * self.column) + INSERT * self.column, OUT_OF_BAND)

    def cheapest(self, i: int, row: np.ndarray, least: int) -> tuple[int, list[int]]:
        """The least cost of row i among even lengths from ``least`` on, and the lengths that have it."""
        lengths = self.column + self.stay[i] - self.width
        costs = np.where((lengths >= least) & (lengths % 2 == 0), row, OUT_OF_BAND)
        cost = int(costs.min())
        return cost, lengths[costs == cost].tolist() if cost < OUT_OF_BAND else []

    def rows_from(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows i and i + 1."""
        if i not in self.block or i + 1 not in self.block:
            end = min((i // self.every + 1) * self.every, len(self.codes))
            self.block = {end: self.kept[end]}
            for k in range(end - 1, i - 1, -1):
                self.block[k] = self.above(k, self.block[k + 1])
        return self.block[i], self.block.get(i + 1, self.block[i])

    def edits(self, i: int, lengths: list[int]) -> str:
        """The first in ASCII order of the cheapest edits that turn the turns from i on into one of ``lengths`` roles.

        The lengths, which must cost the same, are followed together for as long as their edits agree.
        """
        out, n, r = [], len(self.codes), np.array(lengths)

        def cost(row: np.ndarray, i: int, r: np.ndarray) -> np.ndarray:
            at = r - self.stay[i] + self.width
            return np.where((at >= 0) & (at <= 2 * self.width), row[np.clip(at, 0, 2 * self.width)], OUT_OF_BAND)

        here, below = self.rows_from(i)
        while i < n or r.all():  # of two edits that agree, the one that ends comes first
            now = cost(here, i, r)
            if i < n and (fits := cost(below, i + 1, r) + DELETE == now).any():
                letter = "D"
            elif (fits := (r > 0) & (cost(here, i, r - 1) + INSERT == now)).any():
                letter = "I"
            else:  # all lengths are even, so the same role is next in each
                letter, fits = "K" if self.codes[i].lower() == "ua"[r[0] % 2] else "R", r > 0
            out.append(letter)
            r = r[fits] - (letter != "D")
            if letter != "I":
                i += 1
                here, below = self.rows_from(i)
        return "".join(out)


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a conversation, written as in ``AlignmentTable``."""
    # What every alignment costs; each role more or fewer than turns that may stay adds at least 2.
    certain = DELETE * codes.count("d") + CUT_OFF * sum(code.isupper() for code in codes)
    width = 2
    while True:
        table = AlignmentTable(codes, width)
        plain, lengths = table.cheapest(0, table.first, least=0)
        found = [(plain, 0, "", lengths)]
        for i, (cost, lengths) in table.after_system.items():
            found.append((DELETE * i + CUT_OFF * codes[i].isupper() + cost, i + 1, "D" * i + "K", lengths))
        least = min(cost for cost, *_ in found)
        if (needed := (least - certain) // 2) <= width:
            return least, min(before + table.edits(i, lengths) for cost, i, before, lengths in found if cost == least)
        width = needed


def _repair(codes: str) -> dict:
    """Cost, edits and resulting turns: the position of each, and its role if that is new."""
    cost, edits = cheapest_edits(codes)
    position, turns, system = 0, [], False
    for edit in edits:
        position += edit != "I"
        if edit != "D":
            system |= not turns and edit == "K" and codes[position - 1] in "sS"
            role = None if edit == "K" else ("user", "assistant")[(len(turns) - system) % 2]
            turns.append({"position": position if edit != "I" else None, "role": role})
    return {"cost": cost, "audit": edits, "turns": turns}


REPAIR = pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("turns", pa.list_(pa.struct([("position", pa.int64()), ("role", pa.string())])))])


def review_turns(turns: DataFrame) -> DataFrame:
    """Number and judge ``turns`` (conv_id, turn, role, text).

    Adds ``position`` in the conversation, from 1, in order of turn, nulls first, then of role and text.
    ``fault`` is ``blank`` for a text without characters, ``duplicate`` if an earlier turn has the same role
    and text, ``truncated`` if the last character ends no sentence, else null.  ``illegal`` tells whether
    the role may not follow the one before.  Nulls are equal to each other; a null text is blank.
    """
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    initial = F.coalesce(F.left("role", F.lit(1)), F.lit(""))
    ended = F.regexp_like("text", F.lit(r"[.!?][\x20\x09-\x0D]*\z"))
    fault = (
        F.when(~F.coalesce(F.regexp_like("text", F.lit(WORD_CHARACTER)), F.lit(False)), "blank")
        .when(F.row_number().over(alike) > 1, "duplicate").when(~ended, "truncated")
    )
    placed = turns.select("conv_id", "turn", "role", "text", F.row_number().over(in_order).cast("long").alias("position"), F.lag(initial).over(in_order).alias("_before"))
    return placed.select(
        "conv_id", "turn", "role", "text", "position", fault.alias("fault"),
        F.coalesce(~F.concat("_before", initial).isin(*LEGAL), F.lit(False)).alias("illegal"),
    )


def _code() -> Column:
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)


def audit_conversations(reviewed: DataFrame) -> DataFrame:
    """One row per conversation of ``review_turns``: its faults, and the cheapest repair.

    ``gaps`` counts the numbers missing between the least and the greatest turn, ``blank``, ``duplicate``,
    ``truncated`` and ``illegal`` the turns judged so.  ``cost`` and ``audit`` are cost and edits of the repair,
    and ``turns`` are its turns: the ``position`` each comes from, null if it is new, and its ``role`` if that is new.
    """
    ship_package(reviewed.sparkSession)

    @F.arrow_udf(REPAIR_TYPE)
    def repair(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = lru_cache(maxsize=10_000)(_repair)  # short conversations are much alike
        for batch in batches:
            yield pa.array([known(codes.as_py()) if len(codes.as_py()) < 100 else _repair(codes.as_py()) for codes in batch], REPAIR)

    codes = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", _code().alias("code")))), lambda turn: turn["code"]), "")
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    span = F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))
    audits = reviewed.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), *faults, F.count_if("illegal").alias("illegal"), codes.alias("_codes"))
    return audits.withColumn("_repair", repair("_codes")).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "_repair.*")


REPAIR_TYPE = "cost bigint, audit string, turns array<struct<position: bigint, role: string>>"


def repaired_turns(reviewed: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) of all repaired conversations; ``turn`` counts from 1."""
    steps = audits.select("conv_id", F.posexplode("turns").alias("turn", "step"))
    origin = reviewed.select(F.col("conv_id").alias("_conv"), F.col("position").alias("_position"), F.col("role").alias("_role"), "text")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("step.position") == F.col("_position"))
    return steps.join(origin, same, "left").select("conv_id", (F.col("turn") + 1).alias("turn"), F.coalesce("step.role", "_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation of ``turns``, written as lines ``role:text``.

    Turns stream through their task in order, so a conversation may be longer than memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                line = f"{role}:{text}".encode()
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256(line)
                else:
                    digest.update(b"\n" + line)
            yield _digest_batch(done)
        if digest is not None:
            yield _digest_batch([(current, digest.hexdigest())])

    in_order = turns.withColumn("conv_id", F.col("conv_id").cast("long")).repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return in_order.select("conv_id", "role", "text").mapInArrow(run, "conv_id bigint, sha256 string")


def _digest_batch(rows: list[tuple[int | None, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows], pa.int64()), pa.array([d for _, d in rows], pa.string())], names=["conv_id", "sha256"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Audits and repaired turns of all conversations in ``turns`` (conv_id, turn, role, text, ...).

    Rows with a null conv_id are one conversation together.  Other columns are left out; an
    empty table gives two empty ones.  A conversation of which nothing can stay has an audit and no turns.
    """
    spark = turns.sparkSession
    reviewed = stored(spark, review_turns(turns), "reviewed_turns")
    audits = stored(spark, audit_conversations(reviewed), "conversation_audits")
    return audits, repaired_turns(reviewed, audits)
