"""Repair of conversations at the least cost.

A good conversation is empty or has an optional system turn and then user and
assistant turns in alternation, a user's first and an assistant's last. Turns
may be kept, given to the other speaker, deleted, or inserted without a text.

Every place between two turns and everything that may have been said last is a
node, and every edit leads from one node to another. Costs are found from the
last turn back to the first. The edits that lie on a cheapest way remain, at
most one of each kind for a node. Of the cheapest ways, the one whose edits'
initials come first in the alphabet is taken. For that, nodes are ranked by the
first 1, 2, 4, 8, ... initials of their best way: the rank for twice as many
comes from the ranks of a node and of the node that its pointer reaches, and
pointers double with them. Pointers then give all edits of a way at once.

A very long conversation is cut into pieces, which are solved for every way to
enter and leave them. Their costs and ranks are enough to choose among these.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.operators.ranking import dense_index, stable

# Turns that are solved together, and the longest piece of a conversation.
TOGETHER = 50_000
EDITS = ("delete", "insert", "keep", "rerole")  # by their initials
DELETE, INSERT, KEEP, REROLE = 2, 5, 0, 1  # what they cost
TRUNCATED = 5  # for each truncated turn that stays
# What was said last: 0 nothing, 1 system, 2 user, 3 assistant. FOLLOWS is who may speak next.
# KEPT says where a turn leads that stays as it is (row: nobody, system, user, assistant); 4 is nowhere.
FOLLOWS = np.array([2, 2, 3, 2])
KEPT = np.array([[4, 4, 4, 4], [1, 4, 4, 4], [2, 2, 4, 2], [4, 4, 3, 4]])
NEVER = 1 << 40
END = -1  # a piece that ends its conversation


class _Ways:
    """The cheapest edits of conversations, or pieces of them, with the turns
    ``rows`` in ``sizes`` portions. ``leave`` is what each has to end with."""

    def __init__(self, speaker: np.ndarray, doomed: np.ndarray, cut: np.ndarray, rows: np.ndarray, sizes: np.ndarray,
                 leave: np.ndarray):
        ends = np.cumsum(sizes + 1) - 1
        self.first, own = ends - sizes, np.ones(ends[-1] + 1, bool)
        own[ends] = False  # places with a turn after them
        self.row = np.zeros(len(own), np.int64)
        self.row[own] = rows
        self.row[ends] = self.row[ends - 1]
        kept, doomed, extra = KEPT[speaker[self.row]], doomed[self.row][:, None], TRUNCATED * cut[self.row][:, None]
        cost = np.full((len(own) + 1, 5), NEVER)
        cost[ends[leave == END], :4] = [0, 2 * INSERT, INSERT, 0]
        cost[ends[leave != END], leave[leave != END]] = 0

        def choices(at: np.ndarray, here: np.ndarray) -> list[np.ndarray]:
            """The cost of each edit for all nodes at these places."""
            after = cost[at + 1]
            stays = np.where(doomed[at], NEVER, extra[at])
            return [DELETE + after[:, :4], INSERT + here[:, FOLLOWS], KEEP + stays + np.take_along_axis(after, kept[at], 1),
                    REROLE + stays + after[:, FOLLOWS]]

        for back in range(1, int(sizes.max()) + 1):
            at = ends[sizes >= back] - back
            here = np.full((len(at), 4), NEVER)
            for _ in range(3):  # at most two turns are inserted in one place
                here = np.minimum(here, np.minimum.reduce(choices(at, here)))
            cost[at, :4] = here
        self.cost = cost[:-1, :4]

        everywhere = np.arange(len(own))
        best = np.stack(choices(everywhere, self.cost), 2) == self.cost[:, :, None]
        best[~own] = False
        best[ends[leave == END], :, 1] = [False, True, True, False]
        best &= (self.cost < NEVER)[:, :, None]
        going = best.any(2).ravel()
        self.edit = best.argmax(2).ravel()
        state = np.broadcast_to(np.arange(4), kept.shape)
        leads = np.stack([state, FOLLOWS[state], kept, FOLLOWS[state]], 2).reshape(-1, 4)
        node = np.arange(len(going))
        self.said = leads[node, self.edit]
        target = 4 * (node // 4 + (self.edit != 1)) + self.said
        self.pointers = [np.where(going, target, node)]
        self.rank, self.steps = np.where(going, 1 + self.edit, 0), going.astype(np.int64)
        while going[self.pointers[-1]].any():
            pointer = self.pointers[-1]
            self.rank = np.unique(self.rank * (self.rank.max() + 1) + self.rank[pointer], return_inverse=True)[1]
            self.steps = self.steps + self.steps[pointer]
            self.pointers.append(pointer[pointer])

    def edits(self, enter: np.ndarray) -> tuple[np.ndarray, ...]:
        """``(row, step, edit, speaker)`` of all edits, in order."""
        start = 4 * self.first + enter
        node, count = np.repeat(start, self.steps[start]), self.steps[start]
        step = np.arange(len(node)) - np.repeat(np.cumsum(count) - count, count)
        for bit, pointer in enumerate(self.pointers):
            node = np.where(step >> bit & 1, pointer[node], node)
        return self.row[node // 4], step, self.edit[node], self.said[node]


def _pieces(turns: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, list[np.ndarray]]:
    """The turns in order, where each piece starts, its size, and the columns
    that ``_Ways`` takes."""
    turns = turns.sort_by("at")
    starts = turns["opens"].to_numpy().copy()
    starts[0] = True
    starts = np.flatnonzero(starts)
    return turns, starts, np.diff(starts, append=len(turns)), [turns[c].to_numpy() for c in ("speaker", "doomed", "cut")]


def _edit_pieces(turns: pa.Table) -> pa.Table:
    turns, starts, sizes, columns = _pieces(turns)
    ways = _Ways(*columns, np.arange(len(turns)), sizes, turns["leave"].to_numpy()[starts])
    row, step, edit, said = ways.edits(turns["enter"].to_numpy()[starts])
    return pa.table({"at": turns["at"].to_numpy()[row], "step": step, "edit": pa.array(EDITS).take(pa.array(edit)),
                     "said": pa.array(said, pa.int32())})


def _weigh_pieces(turns: pa.Table) -> pa.Table:
    """What each piece costs for every way to enter and to leave it, and which
    of the ways comes first in the alphabet."""
    turns, starts, sizes, columns = _pieces(turns)
    leave = np.arange(END, 4)
    rows = np.concatenate([np.arange(len(turns))] * len(leave))
    ways = _Ways(*columns, rows, np.tile(sizes, len(leave)), np.repeat(leave, len(starts)))
    node = (4 * ways.first[:, None] + np.arange(4)).ravel()
    piece = np.repeat(np.tile(starts, len(leave)), 4)
    return pa.table({"conversation": turns["conversation"].take(pa.array(piece)), "piece": turns["piece"].take(pa.array(piece)),
                     "enter": pa.array(np.tile(np.arange(4), len(ways.first)), pa.int32()),
                     "leave": pa.array(np.repeat(np.repeat(leave, len(starts)), 4), pa.int32()),
                     "cost": ways.cost.reshape(-1)[node], "rank": ways.rank[node]})


def _join_pieces(weights: pa.Table) -> pa.Table:
    """How to enter and leave each piece of one conversation."""
    pieces = defaultdict(list)
    for piece, enter, leave, cost, rank in zip(*(weights[c].to_pylist() for c in ("piece", "enter", "leave", "cost", "rank"))):
        pieces[piece].append((enter, leave, cost, rank))
    rest, chosen = {END: 0}, {}
    for piece in sorted(pieces, reverse=True):
        best = {}
        for enter, leave, cost, rank in pieces[piece]:
            if leave in rest and cost < NEVER:
                best[enter] = min(best.get(enter, (NEVER,)), (cost + rest[leave], rank, leave))
        chosen[piece] = {enter: leave for enter, (_, _, leave) in best.items()}
        rest = {enter: cost for enter, (cost, _, _) in best.items()}
    rows, enter = [], 0
    for piece in sorted(pieces):
        rows.append((piece, enter, chosen[piece][enter]))
        enter = rows[-1][2]
    piece, enter, leave = zip(*rows)
    return pa.table({"conversation": weights["conversation"].take(pa.array([0] * len(rows))), "piece": pa.array(piece, pa.int64()),
                     "enter": pa.array(enter, pa.int32()), "leave": pa.array(leave, pa.int32())})


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", together: int = TOGETHER) -> DataFrame:
    """``(id, at, step, edit, role, text, fault, misplaced)``: what is done to
    every turn of ``turns(id, turn, role, text)``, and what is inserted. In the
    order of ``at`` and ``step``, all rows but the deleted ones are the repaired
    conversation.

    ``fault`` is the first that a turn has: ``blank`` (nothing but white space),
    ``duplicate`` (the conversation has its role and text before) or
    ``truncated`` (the last sign isn't one of ``.!?``). Blank and duplicate turns
    are deleted. ``misplaced`` says that it can't follow the turn before it.
    Both are null for inserted turns. Roles count by their first letter.

    Turns are ordered by ``turn``, nulls first, then by role and text. A null
    role or text counts as empty. Turns without an id belong to no conversation
    and are left out. An empty table gives an empty result, and other columns
    are ignored. A conversation of any length is spread over tasks.
    """
    role, text = F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    known = turns.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("conversation"), "turn", role, text)
    rows = dense_index(known, [F.col("conversation"), F.col("turn").asc_nulls_first(), F.col("role"), F.left("text", F.lit(100)),
                               F.xxhash64("text")], "at")
    letter = F.left("role", F.lit(1))
    seen = stable(rows.select("at", "conversation", letter.alias("letter"), F.sha2(F.concat_ws("\n", "role", "text"), 256).alias("same"),
                              (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
                              (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut")))
    # Both tables have one row for each turn, however long a conversation is.
    first = seen.groupBy("conversation", "same").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    before = seen.select(F.col("at") + 1, "conversation", F.col("letter").alias("before")).toDF("at", "conversation", "before")
    fault = F.when(F.col("blank"), "blank").when(F.col("new").isNull(), "duplicate").when(F.col("cut"), "truncated")
    long = stable(seen.groupBy("conversation").count().where(F.col("count") > together).select("conversation", F.lit(True).alias("long")))
    judged = stable(seen.join(first, "at", "left").join(before, ["at", "conversation"], "left").join(long, "conversation", "left").select(
        "conversation", "at", fault.alias("fault"), F.col("before").isNull().alias("opens"),
        (~F.concat("before", "letter").isin("su", "ua", "au")).alias("misplaced"),
        F.when(F.col("long"), F.floor(F.col("at") / together)).otherwise(-1).alias("piece"),
        F.when(F.col("letter") == "", 0).otherwise(F.instr(F.lit("sua"), F.col("letter"))).alias("speaker")))
    groups = judged.count() // together + 1
    judged = judged.withColumn("group", F.pmod(F.xxhash64("conversation"), F.lit(groups)))
    ready = judged.select("group", "piece", "conversation", "at", "opens", "speaker", F.coalesce(
        F.col("fault").isin("blank", "duplicate"), F.lit(False)).alias("doomed"), F.coalesce(
        F.col("fault") == "truncated", F.lit(False)).alias("cut"))
    id_type = rows.schema["conversation"].dataType.simpleString()
    plan = (ready.where("piece >= 0").groupBy("group", "piece").applyInArrow(
        _weigh_pieces, f"conversation {id_type}, piece long, enter int, leave int, cost long, rank long")
        .groupBy("conversation").applyInArrow(_join_pieces, f"conversation {id_type}, piece long, enter int, leave int"))
    edits = (ready.join(stable(plan), ["conversation", "piece"], "left")
             .withColumn("enter", F.coalesce("enter", F.lit(0))).withColumn("leave", F.coalesce("leave", F.lit(END)))
             .groupBy("group", "piece").applyInArrow(_edit_pieces, "at long, step long, edit string, said int"))
    inserted = F.col("edit") == "insert"
    speaker = F.when(F.col("said") == 2, "user").otherwise("assistant")
    return (edits.join(judged.select("at", "fault", "misplaced"), "at").join(rows, "at").select(
        F.col("conversation").alias(id_col), "at", "step", "edit",
        F.when(inserted | (F.col("edit") == "rerole"), speaker).otherwise(F.col("role")).alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"), F.when(~inserted, F.col("fault")).alias("fault"),
        F.when(~inserted, F.coalesce("misplaced", F.lit(False))).alias("misplaced")))
