"""Shards of equal row count that keep linked documents together: balanced label propagation."""

from __future__ import annotations

from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.tables import number_rows, stored


def place_groups(groups: dict[int, int], rooms: list[int]) -> list[tuple[int, int, int, int]]:
    """(group, first rank, end rank, shard) for groups of the given sizes, largest first; takes their rows off ``rooms``.

    A group goes whole to the fullest shard that has room for it. If none has, it fills the emptiest
    one and what is left of it is placed like a group of its own.
    """
    placed, waiting = [], [(-size, group, 0) for group, size in groups.items()]
    heapify(waiting)
    while waiting:
        size, group, first = heappop(waiting)
        fits = [s for s, room in enumerate(rooms) if room >= -size]
        shard = min(fits, key=rooms.__getitem__) if fits else rooms.index(max(rooms))
        taken = min(-size, rooms[shard])
        rooms[shard] -= taken
        placed.append((group, first, first + taken, shard))
        if taken < -size:
            heappush(waiting, (size + taken, group, first + taken))
    return placed


def deal_out(rooms: list[int]) -> list[tuple[int, int, list[int]]]:
    """(first rank, end rank, shards that take turns) until every shard's room is filled."""
    turns, first, level = [], 0, 0
    for room in sorted({r for r in rooms if r}):
        open_shards = [s for s, r in enumerate(rooms) if r >= room]
        end = first + (room - level) * len(open_shards)
        turns.append((first, end, open_shards))
        first, level = end, room
    return turns


def plan_moves(wanted: dict[tuple[int, int], int], free: dict[int, int]) -> list[tuple[int, int, bool, int, int]]:
    """Moves (from, to, free rows?, first rank, end rank) that leave every shard's size as it is.

    ``wanted`` counts linked documents that want to go from one shard to another, ``free`` the
    unlinked documents of a shard. Opposite wishes are swapped first; what is left is exchanged
    for free documents of the shard that takes it in.
    """
    moves, spent = [], dict.fromkeys(free, 0)
    for (a, b), n in sorted(wanted.items()):
        swapped = min(n, wanted.get((b, a), 0))
        extra = min(n - swapped, free.get(b, 0) - spent.get(b, 0))
        if swapped + extra:
            moves.append((a, b, False, 0, swapped + extra))
        if extra:
            moves.append((b, a, True, spent[b], spent[b] + extra))
            spent[b] += extra
    return moves


def balanced_shards(docs: DataFrame, columns: list[str], link: str, shards: int, rounds: int = 6) -> DataFrame:
    """``columns`` of every document plus ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0).

    Documents with equal ``link`` are linked (null: to none). Groups above a quarter shard are placed
    first, the largest ahead, and stay; only those that no shard has room for are cut. The other
    documents start dealt out evenly in the order of ``columns``. In each round a group leans towards
    the shard that holds most of it, and its other members move there as far as quotas allow: every
    move is matched by one back, so sizes never differ by more than one row. Rounds end once nothing moves, or after ``rounds``. Repeated rows
    are rows of their own; an empty table gives no rows.
    """
    spark = docs.sparkSession
    linked = F.when(F.col(link).isNotNull(), F.xxhash64(link)).alias("_link")
    rows = stored(docs.select(*columns, linked), "shard_rows")
    n = rows.count()
    sizes = rows.where("_link is not null").groupBy("_link").agg(F.count("*").alias("_n")).where("_n > 1")
    # Fewer than 4 * shards groups are that large.
    large = {r["_link"]: r["_n"] for r in sizes.where(F.col("_n") > n // (4 * shards)).collect()}
    rooms = [n // shards + (s < n % shards) for s in range(shards)]
    parts = F.broadcast(spark.createDataFrame(place_groups(large, rooms), "p_link long, p_first long, p_end long, shard int"))
    turns = F.broadcast(spark.createDataFrame(deal_out(rooms), "p_first long, p_end long, p_shards array<int>"))
    within = (F.col("_rank") >= F.col("p_first")) & (F.col("_rank") < F.col("p_end"))
    names = F.broadcast(spark.createDataFrame([(g,) for g in large], "_link long"))
    settled = number_rows(rows.join(names, "_link", "left_semi").select(*columns, "_link"), ["_link"], columns, "_rank") \
        .join(parts, (F.col("_link") == F.col("p_link")) & within).select(*columns, "shard")

    rows = rows.join(names, "_link", "left_anti").join(sizes, "_link", "left") \
        .select(*columns, F.when(F.col("_n") > 1, F.col("_link")).alias("_link"))
    rows = number_rows(rows, [], columns, "_rank").join(turns, within).select(
        *columns, "_link", F.expr("p_shards[cast((_rank - p_first) % size(p_shards) as int)]").alias("shard"))
    for _ in range(rounds):
        rows = stored(rows, "sharded")
        held = rows.where("_link is not null").groupBy("_link", "shard").agg(F.count("*").alias("n"))
        # Ties go to a random shard, so that groups don't all lean the same way.
        goal = held.groupBy("_link").agg(F.max(F.struct("n", F.xxhash64("_link", "shard").alias("tie"), "shard")).alias("most")) \
            .select("_link", F.col("most.shard").alias("goal"))
        # Unlinked documents have no goal; in the join they would all meet in one task.
        aimed = rows.where("_link is not null").join(goal, "_link") \
            .unionByName(rows.where("_link is null").withColumn("goal", F.lit(None).cast("int")))
        wishes = aimed.groupBy("shard", "goal").count().collect()  # at most shards * (shards + 1) rows
        moves = plan_moves({(r.shard, r.goal): r["count"] for r in wishes if r.goal is not None and r.goal != r.shard},
                           {r.shard: r["count"] for r in wishes if r.goal is None})
        if not moves:
            break
        plan = spark.createDataFrame(moves, "p_from int, p_to int, p_free boolean, p_first long, p_end long")
        ranked = number_rows(aimed, ["shard", "goal"], ["_link", *columns], "_rank")
        hit = (F.col("shard") == F.col("p_from")) & (F.col("_rank") >= F.col("p_first")) & (F.col("_rank") < F.col("p_end")) & \
            F.when(F.col("p_free"), F.col("goal").isNull()).otherwise(F.col("goal") == F.col("p_to"))
        rows = ranked.join(F.broadcast(plan), hit, "left").select(
            *columns, "_link", F.coalesce("p_to", "shard").alias("shard"))
    return number_rows(rows.select(*columns, "shard").union(settled), ["shard"], columns, "slot")
