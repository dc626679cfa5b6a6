"""Repair the structure of conversations at the least cost of edits.

A sound conversation is empty or an optional system turn followed by pairs of
user and assistant turns. Each turn is read as one symbol of its role and its
fault, so conversations of the same structure are the same sequence, whatever
they say. Distinct sequences are compressed by Re-Pair, which names frequent
pairs of symbols by rules. Every rule has one min-plus matrix: the least cost,
and the edits that reach it, from each state of the grammar of sound
conversations to each other one. The matrices are made once, from the shortest
rules up, and serve all conversations in which the rule occurs.
"""

from __future__ import annotations

import hashlib
import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlab.llm.batches import slices

# Edits, their costs, and what an unfinished text costs where it stays.
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

PIECE = 4096
# States: nothing yet, behind a system turn, behind a user turn, behind an assistant turn.
STATES = range(4)
_STEPS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
_SOUND_ENDS = (0, 3)
_BLANK, _UNFINISHED = r"^[ \t-\r]*\z", r"[.!?][ \t-\r]*\z"

Matrix = list[list[tuple[int, str] | None]]


def _least(entries: Iterable[tuple[int, str] | None]) -> tuple[int, str] | None:
    return min((x for x in entries if x), default=None)


def _product(a: Matrix, b: Matrix) -> Matrix:
    """First ``a``, then ``b``. Of equal costs the edits that sort first win; as equal costs over the same turns never
    give edits of which one begins the other, the first of both parts are the first of the whole."""
    return [[_least((a[i][k][0] + b[k][j][0], a[i][k][1] + b[k][j][1]) for k in STATES if a[i][k] and b[k][j]) for j in STATES]
            for i in STATES]


def _either(*matrices: Matrix) -> Matrix:
    return [[_least(m[i][j] for m in matrices) for j in STATES] for i in STATES]


def _edit(name: str, roles: str, more: int = 0) -> Matrix:
    """One edit that adds a turn of one of ``roles``; without roles, one that adds none."""
    entry = (COSTS.get(name, 0) + more, name)
    if not roles:
        return [[entry if i == j else None for j in STATES] for i in STATES]
    return [[entry if any(_STEPS[r].get(i) == j for r in roles) else None for j in STATES] for i in STATES]


_INSERT = _edit(INSERT, "ua")
_INSERTS = _either(_edit("", ""), _INSERT, _product(_INSERT, _INSERT))


def _turn(symbol: str) -> Matrix:
    """The edits of one turn: x has to go, capitals are unfinished, o is any role but system, user and assistant."""
    choices = [_edit(DELETE, "")]
    if symbol != "x":
        more = TRUNCATED_COST if symbol.isupper() else 0
        choices.append(_edit(REROLE, "ua", more))
        if symbol.lower() in _STEPS:
            choices.append(_edit(KEEP, symbol.lower(), more))
    return _product(_INSERTS, _either(*choices))


def re_pair(sequences: list[str]) -> tuple[list[list], dict[int, tuple]]:
    """Replace the most frequent pair of neighbours by a new symbol until none occurs twice.

    Returns each sequence in its last form and the pair behind each new symbol.
    """
    symbols = [x for sequence in sequences for x in sequence]
    after, before, starts, at = [], [], [], 0
    for sequence in sequences:
        starts.append(at)
        before += [-1, *range(at, at + len(sequence) - 1)][:len(sequence)]
        after += [*range(at + 1, at + len(sequence)), -1][:len(sequence)]
        at += len(sequence)
    places = defaultdict(set)
    for k, to in enumerate(after):
        if to >= 0:
            places[symbols[k], symbols[to]].add(k)
    order = lambda pair: (-len(places[pair]), str(pair), pair)
    heap = [order(pair) for pair in places]
    heapq.heapify(heap)
    rules = {}
    while heap:
        n, _, pair = heapq.heappop(heap)
        if len(places[pair]) != -n:  # it has changed since
            if len(places[pair]) > 1:
                heapq.heappush(heap, order(pair))
            continue
        if n > -2:
            break
        new, changed = len(rules), set()
        for k in sorted(places.pop(pair)):
            to = after[k]
            if to < 0 or (symbols[k], symbols[to]) != pair:  # it overlapped the one before
                continue
            left, right = before[k], after[to]
            if left >= 0:
                places[symbols[left], symbols[k]].discard(left)
                places[symbols[left], new].add(left)
                changed.add((symbols[left], new))
            if right >= 0:
                places[symbols[to], symbols[right]].discard(to)
                places[new, symbols[right]].add(k)
                changed.add((new, symbols[right]))
                before[right] = k
            symbols[k], symbols[to], after[k] = new, None, right
        rules[new] = pair
        for other in changed:
            heapq.heappush(heap, order(other))
    last = []
    for start, sequence in zip(starts, sequences):
        form, k = [], start if sequence else -1
        while k >= 0:
            form.append(symbols[k])
            k = after[k]
        last.append(form)
    return last, rules


def transfer_matrices(sequences: list[str]) -> list[Matrix]:
    """The least costs and their edits of each sequence, from every state to every other."""
    forms, rules = re_pair(sequences)
    known = {x: _turn(x) for x in set("".join(sequences))}
    for new, (a, b) in rules.items():
        known[new] = _product(known[a], known[b])
    return [reduce(_product, map(known.get, form)) for form in forms]


_MATRIX = "array<struct<cost:long,edits:string>>"


def _solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entry = pa.list_(pa.struct([("cost", pa.int64()), ("edits", pa.string())]))
    for batch in batches:
        for part in slices(batch, "symbols", 1 << 18):
            solved = transfer_matrices(part.column("symbols").to_pylist())
            flat = [[x and {"cost": x[0], "edits": x[1]} for row in matrix for x in row] for matrix in solved]
            yield pa.RecordBatch.from_arrays([part.column("symbols"), pa.array(flat, entry)], ["symbols", "matrix"])


def _join_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest edits of each conversation from its pieces, which come in order."""
    def ended() -> tuple[int, str]:
        return _least(_product([reached] + [[None] * 4] * 3, _INSERTS)[0][end] for end in _SOUND_ENDS)

    def result(rows: list) -> pa.RecordBatch:
        ids, costs, audits = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], ["id", "cost", "audit"])

    current, reached = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            flat = [x and (x["cost"], x["edits"]) for x in row["matrix"]]
            if row["piece"] == 0:
                if reached:
                    done.append((current, *ended()))
                current, reached = row["id"], flat[:4]
            else:
                reached = _product([reached] + [[None] * 4] * 3, [flat[k:k + 4] for k in range(0, 16, 4)])[0]
        yield result(done)
    if reached:
        yield result([(current, *ended())])


def _edited_turns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that edits leave or add: their place in the repaired conversation, the place they had, and a new role."""
    for batch in batches:
        for part in slices(batch, "audit", 1 << 20):
            places, olds, edits, roles = [], [], [], []
            for audit in part.column("audit").to_pylist():
                made = np.frombuffer(audit.encode(), np.uint8)
                own, stays = made != ord(INSERT), made != ord(DELETE)
                old = np.where(own, np.cumsum(own), 0)[stays]
                place = np.arange(len(old))
                places.append(place + 1)
                olds.append(old)
                edits.append(made[stays])
                roles.append((place - len(old) % 2) % 2)  # a system turn leads exactly where the number of turns is odd
            ids = part.column("id").take(pa.array(np.repeat(np.arange(part.num_rows), [len(x) for x in places])))
            edit, role = np.concatenate(edits), np.concatenate(roles)
            name = np.where(edit == ord(KEEP), None, np.array(["user", "assistant"], object)[role])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.concatenate(places)), pa.array(np.concatenate(olds)), pa.array(name, pa.string())],
                ["id", "place", "old_place", "new_role"])


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and the turns of the repaired ones.

    The first result has one row per conversation: conv_id, gaps (missing turn
    numbers), blank, duplicate and truncated (turns by their first fault: no
    text; role and text said before; no mark at the end of the last sentence),
    illegal (neighbours whose roles may not follow each other), cost and audit
    (the first letters of the cheapest edits in order: keep, rerole, delete,
    insert). The second has the turns that are left or inserted: conv_id, place
    (from 1), turn, role and text; inserted ones have no turn and an empty text.

    Turns are read by their number, nulls first; those of equal number by role
    and a hash of the text. A null role is none of the known ones, a null text
    is blank; rows without a conversation form one. A conversation that only
    has turns to delete is left without any.

    A long conversation is cut into pieces of ``PIECE`` turns whose matrices
    are joined in order, and texts travel once, to the turns that stay.
    """
    text, role = F.col("text"), F.col("role")
    both = [x for c in (role, text) for x in (c, c.isNull())]
    key = [x for c in (F.col("conv_id"), F.col("turn")) for x in (c, c.isNull())]
    source = (turns.select(F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                           F.col(role_col).alias("role"), F.col(text_col).alias("text"))
              .withColumns({"said": F.xxhash64(*both), "said_too": F.xxhash64(F.lit(1), *both)})
              .withColumns({"row": F.xxhash64("said", *key), "row_too": F.xxhash64("said_too", *key)}))
    conversation = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "said", "said_too")
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    read = (source.select("conv_id", "turn", "role", "said", "said_too", "row", "row_too", initial.alias("initial"),
                          (text.isNull() | text.rlike(_BLANK)).alias("blank"), (~text.rlike(_UNFINISHED)).alias("unfinished"))
            .withColumns({"old_place": F.row_number().over(conversation), "pair": F.concat(F.lag("initial").over(conversation), "initial"),
                          "turn_before": F.lag("turn").over(conversation)})
            .withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "said", "said_too").orderBy("old_place"))))
    fault = F.when(F.col("blank"), "blank").when(F.col("copy") > 1, "duplicate").when(F.col("unfinished"), "truncated")
    known = F.when(F.col("initial").isin(*_STEPS), F.col("initial")).otherwise("o")
    read = read.withColumn("fault", fault).withColumn(
        "symbol", F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)).checkpoint()

    pieces = (read.groupBy(F.col("conv_id").alias("id"), F.floor((F.col("old_place") - 1) / PIECE).alias("piece"))
              .agg(F.array_sort(F.collect_list(F.struct("old_place", "symbol"))).alias("symbols"))
              .select("id", "piece", F.array_join("symbols.symbol", "").alias("symbols")))
    solved = pieces.select("symbols").distinct().mapInArrow(_solve, f"symbols string, matrix {_MATRIX}")
    needed = F.when(F.col("piece") == 0, F.slice("matrix", 1, 4)).otherwise(F.col("matrix"))
    repairs = (pieces.join(solved, "symbols").select("id", "piece", needed.alias("matrix"))
               .repartition("id").sortWithinPartitions("id", "piece")
               .mapInArrow(_join_pieces, "id long, cost long, audit string").checkpoint())

    count = lambda condition: F.count_if(condition).alias
    report = read.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))),
                   F.lit(0)).cast("long").alias("gaps"),
        *[count(F.col("fault") == x)(x) for x in ("blank", "duplicate", "truncated")], count(~F.col("pair").isin("su", "ua", "au"))("illegal"))
    report = report.join(repairs, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")

    edited = repairs.mapInArrow(_edited_turns, "id long, place long, old_place long, new_role string")
    rows = read.select("conv_id", "old_place", "row", "row_too")
    stay = (edited.where("old_place > 0")
            .join(rows, F.col("conv_id").eqNullSafe(F.col("id")) & (edited.old_place == rows.old_place))
            .select("row", "row_too", "place", "new_role"))
    stay = (source.select("row", "row_too", "conv_id", "turn", "role", "text").dropDuplicates(["row", "row_too"]).join(stay, ["row", "row_too"])
            .select("conv_id", "place", "turn", F.coalesce("new_role", "role").alias("role"), "text"))
    added = edited.where("old_place = 0").select(
        F.col("id").alias("conv_id"), "place", F.lit(None).cast("long").alias("turn"), F.col("new_role").alias("role"), F.lit("").alias("text"))
    return report, stay.unionByName(added)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        ids, found = [], []
        for conversation, place, role, text in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "place", "role", "text"))):
            if place == 1:
                if digest:
                    ids.append(current)
                    found.append(digest.hexdigest())
                current, digest = conversation, hashlib.sha256()
            digest.update(f"{chr(10) if place > 1 else ''}{role or ''}:{text or ''}".encode())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.string())], ["conv_id", "sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of all its ``role:text`` lines, for repaired turns.

    The turns of a conversation are read one after another, so a long one needs no memory.
    """
    return (turns.select("conv_id", "place", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(_digests, "conv_id long, sha256 string"))
