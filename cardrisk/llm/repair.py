"""Repair of conversations whose turns were lost, repeated, cut off or mislabelled.

A sound conversation has an optional system turn, then user and assistant by
turns.  `edits` finds the cheapest way there: a turn is kept, given another
role or deleted, and empty turns are inserted.  Of equally cheap ways, the one
whose edits read first in the alphabet wins.

The search walks along the turns with one survivor for each state that the
repaired part can be in.  Survivors are leaves of a tree of steps; a step that
no survivor needs any longer is dropped, and once all survivors stem from one
step, everything up to it is settled and leaves memory.  Two survivors always
differ somewhere in their unsettled steps, and the order of those complete
steps is carried along, so a tie is decided by all of them at once.

A conversation of any length may span several *portions* of the sorted turns,
which different tasks walk through.  Where a portion begins or ends inside a
conversation, its task keeps one result for each state it could begin and end
in; joining these takes a few rows for each portion.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.tables import small_batches, written

INSERT, REROLE, DELETE, CUT_OFF = 3, 3, 4, 3

# States: nothing yet, after the system turn, after a user's, after an assistant's.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_INITIALS = "sua"
# The turn that an insertion or a new role gives in each state, and what completes a conversation.
_NEXT = {_EMPTY: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_CLOSING = {_EMPTY: "", _SYSTEM: "II", _USER: "I", _ASSISTANT: ""}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}

_SPACE = " \t\n\x0b\x0c\r"


def _moves(kind: int) -> list[tuple[int, int, int, str]]:
    """Ways past one turn: (state before, state after, cost, edits).

    ``kind`` holds the turn's role in two bits, then whether it has to go and
    whether it is cut off.  Insertions stand before the turn that needs them;
    before a deletion they would only read later in the alphabet.
    """
    role, gone, cut_off = kind & 3, kind & 4, CUT_OFF if kind & 8 else 0
    out = [(state, state, DELETE, "D") for state in _NEXT]
    for state in _NEXT if not gone else ():
        at = state
        for inserted in range(3):
            if role and (role == _NEXT[at] or role == _SYSTEM and at == _EMPTY):
                out.append((state, role, INSERT * inserted + cut_off, "I" * inserted + "K"))
            out.append((state, _NEXT[at], INSERT * inserted + REROLE + cut_off, "I" * inserted + "R"))
            at = _NEXT[at]
    return out


_MOVES = [_moves(kind) for kind in range(16)]


class _Step:
    __slots__ = ("before", "after", "what")

    def __init__(self, before: _Step | None, what: tuple | None):
        self.before, self.what = before, what
        self.after: list[_Step] = []  # steps that refer to this one


class Survivors:
    """The cheapest way to each state, and the steps that are not settled yet."""

    def __init__(self, start: int = _EMPTY):
        self.root = _Step(None, None)
        self.best = {start: (0, 0, self.root)}  # cost, order among the survivors, last step

    def step(self, at: int, moves) -> Iterator[tuple]:
        """Take the best move to each state; yield the steps this settles, as (at, *move)."""
        found: dict[int, tuple] = {}
        for move in moves:
            if move[0] in self.best:
                cost, order, last = self.best[move[0]]
                way = (cost + move[2], order, move[3], last, move)
                if move[1] not in found or way[:3] < found[move[1]][:3]:
                    found[move[1]] = way
        earlier = [last for _, _, last in self.best.values()]
        self.best = {}
        for order, way in enumerate(sorted(found.values(), key=lambda w: w[1:3])):
            step = _Step(way[3], (at, *way[4]))
            way[3].after.append(step)
            self.best[way[4][1]] = (way[0], order, step)
        for last in earlier:
            while last is not self.root and not last.after:
                last.before.after.remove(last)
                last = last.before
        while len(self.root.after) == 1:
            self.root = self.root.after[0]
            self.root.before = None
            yield self.root.what

    def unsettled(self, state: int) -> list[tuple]:
        """Remaining steps of the survivor in ``state``."""
        out, last = [], self.best[state][2]
        while last is not self.root:
            out.append(last.what)
            last = last.before
        return out[::-1]

    def end(self) -> int:
        """The state whose survivor makes the best complete conversation."""
        return min(self.best, key=lambda s: (self.best[s][0] + INSERT * len(_CLOSING[s]), self.best[s][1]))


# ``start`` and ``end``: the states of the portion's conversation under which an
# edit applies; end -1 means any, and 4 more that the conversation ends there.
_EDIT = ("id long, portion int, start int, end int, at long, step int, edit string, role string, cost int, "
         "place int")
_ANY, _LAST = -1, 4


class _Edits:
    """Rows on their way out of a task."""

    def __init__(self):
        self.rows: list[tuple] = []

    def add(self, group, start, end, step) -> None:
        at, state, _, cost, edits = step
        for k, edit in enumerate(edits):
            state = _NEXT[state] if edit in "IR" else state
            own = INSERT if edit == "I" else cost - INSERT * (len(edits) - 1)
            self.rows.append((*group, start, end, at, k, edit, _ROLES[state] if edit in "IR" else None, own, None))

    def close(self, group, start, end, at, state) -> None:
        for k, edit in enumerate(_CLOSING[state]):
            state = _NEXT[state]
            self.rows.append((*group, start, end, at, 3 + k, edit, _ROLES[state], INSERT, None))

    def batch(self) -> pa.RecordBatch:
        kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
        fields = [f.split() for f in _EDIT.split(", ")]
        columns = list(zip(*self.rows)) or [()] * len(fields)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, (_, t) in zip(columns, fields)],
                                          names=[n for n, _ in fields])


def _finish(out: _Edits, group, ways: dict[int, Survivors], at: int, border: bool) -> None:
    if not border:
        ways = ways[_EMPTY]
        end = ways.end()
        for step in ways.unsettled(end):
            out.add(group, _EMPTY, _ANY, step)
        out.close(group, _EMPTY, _ANY, at, end)
        return
    for start, survivors in ways.items():
        for end, (cost, place, _) in survivors.best.items():
            for step in survivors.unsettled(end):
                out.add(group, start, end, step)
            out.close(group, start, end + _LAST, at, end)
            out.rows.append((*group, start, end, at, None, None, None, cost, place))


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of each conversation in a portion; rows come in order of ``at``."""
    out, group, ways, at, border = _Edits(), None, {}, 0, True
    for batch in batches:
        for own, portion, at_row, kind in zip(*(batch.column(c).to_pylist() for c in ("id", "portion", "at", "kind"))):
            if (own, portion) != group:
                new = group is None or group[1] != portion
                if group:
                    _finish(out, group, ways, at, border or new)
                group, border = (own, portion), new
                ways = {start: Survivors(start) for start in (_NEXT if border else (_EMPTY,))}
            at = at_row
            for start, survivors in ways.items():
                for step in survivors.step(at, _MOVES[kind]):
                    out.add(group, start, _ANY, step)
        yield out.batch()
    if group:
        _finish(out, group, ways, at, True)
    yield out.batch()


def _joined(borders) -> Iterator[tuple]:
    """How conversations pass through the portions they share: (id, portion, start, end, last)."""
    portions: dict = {}
    for r in borders:
        portions.setdefault(r["id"], {}).setdefault(r["portion"], []).append((r["start"], r["end"], r["cost"], r["place"]))
    for own, parts in portions.items():
        survivors = Survivors()
        steps = [s for portion in sorted(parts) for s in survivors.step(portion, parts[portion])]
        steps += survivors.unsettled(survivors.end())
        for portion, start, end, _, _ in steps:
            yield own, portion, start, end, portion == max(parts)


def ordered_turns(df: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                  text_column: str = "text") -> DataFrame:
    """All turns in order with their faults: (id, turn, role, text, at, portion, fault).

    ``at`` rises through each conversation: by turn, nulls first, equal turns by
    role and text.  ``fault`` is ``blank`` (no text but white space),
    ``duplicate`` (role and text stood earlier in the conversation),
    ``truncated`` (the text does not end in ``.``, ``!`` or ``?``) or null; the
    first that applies.  A null role or text is one space.  Turns without an id
    form one conversation.  Other columns take no part.
    """
    small_batches(df.sparkSession)
    text = lambda name: F.coalesce(F.col(f"`{name}`"), F.lit(" "))
    turns = df.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{turn_column}`").cast("long").alias("turn"),
                      text(role_column).alias("role"), text(text_column).alias("text"))
    # Beginnings of texts suffice to part them, and keep the sampled bounds small.
    turns = (turns.repartitionByRange("id", "turn", F.left("role", F.lit(16)), F.left("text", F.lit(64)))
             .sortWithinPartitions("id", "turn", "role", "text")
             .withColumn("at", F.monotonically_increasing_id()))
    turns = written(turns, "ordered-turns")
    said = F.sha2(F.concat_ws(":", F.length("role").cast("string"), "role", "text"), 256)
    first = turns.groupBy("id", said.alias("said")).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    last = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    fault = (F.when(last == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    return written(turns.join(first, "at", "left").select(
        "id", "turn", "role", "text", "at", F.shiftright("at", 33).cast("int").alias("portion"), fault.alias("fault")),
        "judged-turns")


def _initial(role: Column) -> Column:
    return F.left(role, F.lit(1))


def edits(turns: DataFrame) -> DataFrame:
    """The cheapest edits of `ordered_turns`: (id, at, step, edit, role, cost), in order of at and step.

    ``edit`` is K (keep), R (other role), D (delete) or I (insert an empty
    turn); ``role`` is the new role of R and I.  Blank and duplicate turns have
    to go; other truncated turns cost more.  A role that begins with none of
    s, u and a cannot be kept.
    """
    kind = (F.instr(F.lit(_INITIALS), _initial(F.col("role"))) * (F.col("role") != "").cast("int")
            + F.when(F.col("fault").isin("blank", "duplicate"), 4).when(F.col("fault") == "truncated", 8).otherwise(0))
    portions = (turns.agg(F.max("portion")).first()[0] or 0) + 1
    found = written(turns.select("id", "portion", "at", kind.alias("kind")).repartitionById(portions, "portion")
                    .sortWithinPartitions("at").mapInArrow(_walk, _EDIT), "conversation-edits")
    # Two conversations per portion at most can reach into another one.
    borders = found.where("edit IS NULL").collect()
    through = turns.sparkSession.createDataFrame(
        list(_joined(borders)), "own long, part int, begins int, ends int, last boolean")
    applies = F.col("part").isNull() | (F.col("start") == F.col("begins")) & (
        F.col("end").isin(_ANY) | (F.col("end") == F.col("ends"))
        | F.col("last") & (F.col("end") == F.col("ends") + _LAST))
    return (found.where("edit IS NOT NULL")
            .join(F.broadcast(through), F.col("id").eqNullSafe(F.col("own")) & (F.col("portion") == F.col("part")), "left")
            .where(applies).select("id", "at", "step", "edit", "role", "cost"))


def repair(turns: DataFrame) -> DataFrame:
    """`edits` with the turns they apply to: (id, at, step, edit, role, text, cost).

    Rows other than deletions, in order of at and step, are the repaired conversation.
    """
    own = turns.select("at", F.col("role").alias("old"), "text")
    inserted = F.col("edit") == "I"
    return edits(turns).join(own, "at").select(
        "id", "at", "step", "edit", F.coalesce("role", "old").alias("role"),
        F.when(inserted, F.lit("")).otherwise(F.col("text")).alias("text"), "cost")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits and checksum of each conversation; rows come in order, and none is held."""
    names = ["id", "cost", "audit", "repaired_sha256"]
    group, held, cost, audit, digest, kept = None, False, 0, [], hashlib.sha256(), False
    done: list[tuple] = []
    for batch in batches:
        for own, edit, role, text, price in zip(*(batch.column(c).to_pylist() for c in (
                "id", "edit", "role", "text", "cost"))):
            if not held or own != group:
                if held:
                    done.append((group, cost, "".join(audit), digest.hexdigest()))
                group, held, cost, audit, digest, kept = own, True, 0, [], hashlib.sha256(), False
            cost += price
            audit.append(edit)
            if edit != "D":
                digest.update(f"{chr(10) if kept else ''}{role}:{text}".encode())
                kept = True
        yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done], _DIGESTS)
        done = []
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(names, (group, cost, "".join(audit), digest.hexdigest())))], _DIGESTS)


_DIGESTS = pa.schema([("id", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _illegal(turns: DataFrame) -> DataFrame:
    """Neighbouring turns whose roles may not follow each other, as (id, illegal).

    Neighbours are found within each portion; one row for each portion of a
    conversation then joins the ends.
    """
    pair = lambda a, b: (~F.concat(a, b).isin("su", "ua", "au")).cast("long")
    initial = _initial(F.col("role"))
    inside = Window.partitionBy("id", "portion").orderBy("at")
    parts = (turns.select("id", "portion", "at", initial.alias("own"), F.lag(initial).over(inside).alias("earlier"))
             .groupBy("id", "portion").agg(F.coalesce(F.sum(pair(F.col("earlier"), F.col("own"))), F.lit(0)).alias("n"),
                                           F.min_by("own", "at").alias("head"), F.max_by("own", "at").alias("tail")))
    before = F.lag("tail").over(Window.partitionBy("id").orderBy("portion"))
    return (parts.withColumn("joint", F.coalesce(pair(before, F.col("head")), F.lit(0)))
            .groupBy("id").agg(F.sum(F.col("n") + F.col("joint")).alias("illegal")))


def repair_report(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, cost and result of the repair for each conversation named in ``ids`` (id).

    ``turns`` comes from `ordered_turns`.  ``gaps`` counts the missing numbers
    between the first and the last turn, ``audit`` lists all edits in order and
    ``repaired_sha256`` covers the repaired ``role:text`` lines.  A conversation
    without turns has zeros, no edits and the checksum of nothing.  The
    checksum runs through a conversation in one task, which holds one batch.
    """
    n = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = turns.groupBy("id").agg(gaps.alias("gaps"), n("blank"), n("duplicate"), n("truncated"))
    digests = (repair(turns).repartition("id").sortWithinPartitions("id", "at", "step")
               .select("id", "edit", "role", "text", "cost").mapInArrow(_digests, "id long, cost long, audit string, repaired_sha256 string"))
    report = ids.select(F.col("id").cast("long").alias("name")).distinct()
    for part in (faults, _illegal(turns), digests):
        report = report.join(part, F.col("name").eqNullSafe(part["id"]), "left").drop("id")
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return report.select(
        F.col("name").alias("id"), *[zero(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
