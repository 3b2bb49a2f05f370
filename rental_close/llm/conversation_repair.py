"""Repair of conversations whose turns are lost, empty, repeated or given to the wrong role.

A well-formed conversation is an optional system turn and then pairs of a user's and an
assistant's turn. The grammar of repairs has a nonterminal per pair of places in that order,
such as "from after a user's turn to the end of a pair"; it derives every span of turns that
edits can turn into what stands between the two places. Its rules join two nonterminals or
edit one turn, so spans are parsed as in the algorithm of Cocke, Younger and Kasami, by rising
length. A span's cell keeps the cheapest edits per nonterminal. With such a grammar any split
of a span gives the same cell, so each one is joined from two halves only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What each edit costs, by its initial: keep, give to the other role, delete, insert.
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
#: What a truncated turn costs that stays.
TRUNCATED_COST = 1

#: Places in a well-formed conversation, and where the turns of each role lead from them.
START, AFTER_SYSTEM, AFTER_USER, AFTER_PAIR = range(4)
STEPS = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
         (AFTER_USER, "a"): AFTER_PAIR, (AFTER_PAIR, "u"): AFTER_USER}
ROLES = {"u": "user", "a": "assistant"}

WHITE = " \t\n\x0b\x0c\r"

#: The cheapest edits per nonterminal: their cost and their initials in order.
Cell = dict[tuple[int, int], tuple[int, str]]


def _joined(first: Cell, second: Cell) -> Cell:
    """The cell of two adjacent spans. Among edits of equal cost the alphabetically first win."""
    out: Cell = {}
    for (start, middle), (cost, edits) in first.items():
        for end in range(middle, AFTER_PAIR + 1) if middle < AFTER_USER else (AFTER_USER, AFTER_PAIR):
            more = second.get((middle, end))
            if more:
                found = cost + more[0], edits + more[1]
                if (start, end) not in out or found < out[start, end]:
                    out[start, end] = found
    return out


def _insertions() -> Cell:
    """The cell of the empty span: nothing, or turns that are inserted."""
    cell: Cell = {(place, place): (0, "") for place in range(4)}
    inserted = cell | {(start, end): (COSTS["I"], "I") for (start, role), end in STEPS.items() if role in ROLES}
    while (more := _joined(cell, inserted)) != cell:
        cell = more
    return cell


INSERTIONS = _insertions()


@lru_cache(maxsize=1 << 10)
def _turn_cell(kind: str) -> Cell:
    """The cell of one turn, given as ``-`` if it must go, ``+`` if truncated, else ``=``, and its role's initial."""
    cell: Cell = {(place, place): (COSTS["D"], "D") for place in range(4)}
    if kind[0] != "-":
        more = TRUNCATED_COST * (kind[0] == "+")
        for (start, role), end in STEPS.items():
            if role == kind[1:]:
                cell[start, end] = COSTS["K"] + more, "K"
            elif role in ROLES:
                cell[start, end] = COSTS["R"] + more, "R"
    return _joined(_joined(INSERTIONS, cell), INSERTIONS)


@lru_cache(maxsize=1 << 16)
def _short_parse(kinds: tuple[str, ...]) -> tuple[int, str]:
    return _parse(kinds)


def _parse(kinds: tuple[str, ...]) -> tuple[int, str]:
    spans = list(map(_turn_cell, kinds))
    while len(spans) > 1:  # spans of 1, 2, 4 and so on turns
        pairs = [_joined(a, b) for a, b in zip(spans[::2], spans[1::2], strict=False)]
        spans = pairs + spans[len(pairs) * 2:]
    (cell,) = spans or [INSERTIONS]
    return min(cell[START, end] for end in (START, AFTER_PAIR) if (START, end) in cell)


def cheapest_edits(kinds: list[str]) -> tuple[int, str]:
    """Cost and initials of the edits that repair turns of these kinds (see ``_turn_cell``)."""
    return (_short_parse if len(kinds) <= 16 else _parse)(tuple(kinds))


def edited_turns(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """Role and text of the turns after ``edits``. Inserted turns are empty."""
    out, place, rest = [], START, iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if place == AFTER_USER else "u"]
        place = STEPS[place, role[0]]
        out.append((role, text))
    return out


class _Conversation:
    """The turns of one conversation, taken in order.

    Of turns that are deleted anyway only the kind is kept, so copies of a turn cost no memory.
    """

    def __init__(self):
        self.kinds, self.turns, self.seen = [], [], set()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.last_role = 0, None
        self.first_number, self.last_number, self.numbers = None, None, 0

    def add(self, number: int | None, role: str, text: str) -> None:
        if number is not None and number != self.last_number:
            self.first_number = number if self.first_number is None else self.first_number
            self.last_number, self.numbers = number, self.numbers + 1
        end = text.rstrip(WHITE)[-1:]
        turn = role, text
        fault = ("blank" if not end else "duplicate" if turn in self.seen
                 else "truncated" if end not in ".!?" else None)
        if fault:
            self.faults[fault] += 1
        if self.last_role is not None and self.last_role + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.last_role = role[:1]
        self.seen.add(turn)
        gone = fault in ("blank", "duplicate")
        self.kinds.append(("-" if gone else "+" if fault else "=") + role[:1])
        self.turns.append(("", "") if gone else turn)

    def repaired(self) -> dict:
        cost, edits = cheapest_edits(self.kinds)
        gaps = self.last_number - self.first_number + 1 - self.numbers if self.numbers else 0
        return {"gaps": gaps, **self.faults, "illegal": self.illegal, "cost": cost, "edits": edits,
                "turns": [{"role": role, "text": text} for role, text in edited_turns(self.turns, edits)]}


_RESULTS = (T.StructType().add("gaps", T.LongType()).add("blank", T.LongType()).add("duplicate", T.LongType())
            .add("truncated", T.LongType()).add("illegal", T.LongType()).add("cost", T.LongType())
            .add("edits", T.StringType())
            .add("turns", T.ArrayType(T.StructType().add("role", T.StringType()).add("text", T.StringType()))))
#: Conversations that are returned together.
BATCH_CONVERSATIONS = 1000


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Repair every conversation by its cheapest edits.

    A conversation's turns are taken by number (those without one first), then role and text. A
    turn is *blank* if it has nothing but ASCII white space, else a *duplicate* if role and text
    occurred before, else *truncated* if its last sign is none of ``.!?``. Blank and duplicate
    turns are deleted.

    Returns a row per conversation: its id, ``gaps`` (missing numbers between the first and the
    last), how many turns are ``blank``, ``duplicate`` and ``truncated``, ``illegal`` (roles that
    don't follow one another), ``cost``, ``edits`` (initials of ``COSTS``, in order) and
    ``turns`` (role and text after the repair). A NULL role or text counts as empty; turns
    without an id form a conversation of their own; repeated rows are duplicates; other columns
    are ignored. One task reads a conversation's turns in order and keeps each text once.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("bigint").alias("number"),
                        *[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in
                          ((role_col, "role"), (text_col, "text"))])
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), *_RESULTS.fields])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, done, current = [], [], None

        def batch_of_results(like: pa.Schema) -> pa.RecordBatch:
            columns = [pa.array(ids, like.field(0).type)]
            for field in _RESULTS:
                kind = (pa.int64() if field.dataType == T.LongType() else pa.string() if field.name == "edits"
                        else pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))
                columns.append(pa.array([row[field.name] for row in done], kind))
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for batch in batches:
            for own_id, *turn in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                if current is None or own_id != ids[-1]:
                    if current:
                        done.append(current.repaired())
                        if len(done) == BATCH_CONVERSATIONS:
                            yield batch_of_results(batch.schema)
                            ids, done = [], []
                    ids.append(own_id)
                    current = _Conversation()
                current.add(*turn)
            held = batch.schema
        if current:
            done.append(current.repaired())
            yield batch_of_results(held)

    return (rows.repartition("id").sortWithinPartitions("id", F.col("number").asc_nulls_first(), "role", "text")
            .mapInArrow(repair, schema).withColumnRenamed("id", id_col))


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """``repair_conversations`` with a digest in place of the turns.

    ``edits`` becomes ``audit``; ``repaired_sha256`` is of a line ``role:text`` per turn.
    """
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return (repaired.withColumnRenamed("edits", "audit")
            .withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("turns"))
