"""Balanced label propagation: shards of even size that keep linked documents
together (after Ugander and Backstrom, 2013)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.operators.ranking import dense_index, stable


def _at(values: list[int], shard: str) -> Column:
    """The entry of a list, one number for each shard, that ``shard`` names."""
    return F.get(F.array(*(F.lit(v).cast("long") for v in values)), F.col(shard))


def _before(values: list[int]) -> list[int]:
    return [sum(values[:i]) for i in range(len(values))]


def _flows(wanted: dict[tuple[int, int], int], room: list[int]) -> list[tuple[int, int, float, float]]:
    """``(shard, target, flow, chance)``: how many of the rows that want to move
    from one shard to another may. As many as want to come back change places
    with them; the free places of a shard are shared out among the others."""
    rest = {k: n - min(n, wanted.get(k[::-1], 0)) for k, n in wanted.items()}
    into = {t: sum(n for (_, to), n in rest.items() if to == t) for _, t in wanted}
    flows = []
    for (s, t), n in wanted.items():
        flow = n - rest[s, t] + (min(rest[s, t], room[t] * rest[s, t] / into[t]) if into[t] else 0)
        flows.append((s, t, float(flow), flow / n))
    return flows


def _propagate(linked: DataFrame, shards: int, capacity: int) -> DataFrame:
    """Move linked rows towards the shard where most rows with their link are.

    Rows that share a link are each other's neighbours, so a link's rows are
    counted by shard and never paired. In every other round, rows head for the
    fullest shard of their link, where they change places with rows that want to
    leave it for theirs; in the rounds between, for the fullest that has room. If
    more rows want to move than may, a hash decides who goes. It ends when two
    rounds have changed less than a thousandth of what is apart and together.
    """
    spark, turn, earlier = linked.sparkSession, 0, []
    while True:
        votes = stable(linked.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("own")))
        # Parts count every link alike; pairs tell how far a large one has gathered.
        parts, links, pairs = votes.groupBy("link").agg(F.count(F.lit(1)).alias("parts"), F.sum(
            F.col("own").cast("double") ** 2).alias("pairs")).agg(F.sum("parts"), F.count(F.lit(1)), F.sum("pairs")).first()
        if not links or parts == links:
            return linked
        earlier.append((parts - links, pairs))
        if turn > 1 and parts - links > 0.999 * earlier[-3][0] and pairs < 1.001 * earlier[-3][1]:
            return linked
        load = dict(votes.groupBy("shard").agg(F.sum("own")).collect())  # a row for each shard
        room = [max(0, capacity - load.get(s, 0)) for s in range(shards)]
        heads = votes if turn % 2 == 0 else votes.where(_at(room, "shard") > 0)
        best = (heads.groupBy("link")
                .agg(F.max(F.struct("own", F.xxhash64("link", "shard").alias("tie"), "shard")).alias("top"))
                .select("link", F.col("top.own").alias("there"), F.col("top.shard").alias("target")))
        # A row isn't its own neighbour, so one of two separate copies moves.
        moves = votes.join(best, "link").where("shard <> target and there > own - 1")
        wanted = {(s, t): n for s, t, n in moves.groupBy("shard", "target").agg(F.sum("own")).collect()}  # one for each two shards
        flows = spark.createDataFrame(_flows(wanted, room), "shard int, target int, flow double, chance double")
        plan = moves.join(F.broadcast(flows), ["shard", "target"]).select("link", "shard", "own", "target", "flow", "chance")
        # Groups that fit in move whole; only a group too large for the flow is cut.
        decides = F.when(F.col("own") <= F.col("flow") / 20, F.xxhash64("link", "shard", F.lit(turn))).otherwise(
            F.xxhash64("row", F.lit(turn)))
        goes = F.pmod(decides, F.lit(1_000_003)) / 1_000_003.0 < F.col("chance")
        linked = stable(linked.join(plan, ["link", "shard"], "left").withColumn(
            "shard", F.when(goes, F.col("target")).otherwise(F.col("shard"))).select(linked.columns))
        turn += 1


def balanced_shards(docs: DataFrame, id_col: str, link_col: str, shards: int) -> DataFrame:
    """``docs`` with a ``shard`` from 0 on and its ``slot`` there, gapless
    from 0. Row counts of any two shards differ by at most one.

    Rows with equal ``link_col`` are linked and end up in the same shard
    wherever capacity allows; a group larger than a shard fills several. A null
    link links nothing. Rows start in a shard given by a hash of their id,
    linked rows are moved by label propagation, and then the surplus of each
    shard, unlinked rows first, fills the free places of the others. Repeated
    rows each get a slot, an empty table gives an empty result, and the other
    columns are kept, unless they are named ``shard`` or ``slot``.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = stable(docs.select(F.struct(*kept).alias("kept"), F.col(link_col).alias("link"),
                              F.xxhash64(id_col).alias("row")))
    total = rows.count()
    groups = rows.groupBy("link").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1 and link is not null")
    start = F.pmod(F.xxhash64("row", F.lit(1)), F.lit(shards)).cast("int")
    placed = stable(rows.join(groups, "link", "left").select(
        "kept", "link", "row", start.alias("shard"), F.col("copies").isNotNull().alias("linked")))
    moved = _propagate(placed.where("linked"), shards, total // shards)
    index = dense_index(placed.where("not linked").unionByName(moved),
                        [F.col("shard"), F.col("linked").desc(), F.col("link"), F.col("row")])

    have = dict(index.groupBy("shard").count().collect())  # a row for each shard
    have = [have.get(s, 0) for s in range(shards)]
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    free = [max(0, q - h) for q, h in zip(quota, have)]
    over = [max(0, h - q) for q, h in zip(quota, have)]
    # Surplus rows are numbered through all shards, as are the free places.
    ranked = index.withColumn("rank", F.col("index") - _at(_before(have), "shard"))
    number = _at(_before(over), "shard") + F.col("rank") - _at(quota, "shard")
    places = F.array(*(F.lit(v).cast("long") for v in _before(free)))
    ranked = ranked.withColumn("number", F.when(F.col("rank") >= _at(quota, "shard"), number)).withColumn(
        "to", F.when(F.col("number").isNotNull(),
                     F.size(F.filter(places, lambda p: p <= F.col("number"))) - 1))
    slot = F.when(F.col("to").isNull(), F.col("rank")).otherwise(
        _at(have, "to") + F.col("number") - _at(_before(free), "to"))
    return ranked.select("kept.*", F.coalesce("to", "shard").alias("shard"), slot.alias("slot"))
