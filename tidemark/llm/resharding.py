"""Resharding a corpus while moving the fewest bytes.

The rows of each present shard are dealt into blocks by a hash. From the
shards' sizes and the wanted capacities, a minimum-cost flow says how many bytes
go from each old shard to each new one; staying costs nothing. Blocks then
follow the flow, large ones first, and the smallest ones even out what is left.
Only shards that gain or lose rows are written anew.

The driver sees one row per block: at most ``BLOCKS`` for each old shard.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import run_dir

BLOCKS = 4096


def cheapest_flow(supply: list[int], capacity: list[int], cost: list[list[float]]) -> list[list[int]]:
    """Amounts from each supply to each capacity with the least total cost.

    Augments along the cheapest path with room left, until nothing is left to
    send. The capacities must hold all supplies.
    """
    flow = [[0] * len(capacity) for _ in supply]
    supply, capacity = list(supply), list(capacity)
    while any(supply):
        # Cheapest way to each end point: forward along any link, backward along links in use.
        to_source = [0.0 if left else float("inf") for left in supply]
        to_sink = [float("inf")] * len(capacity)
        from_source, from_sink = [-1] * len(capacity), [-1] * len(supply)
        changed = True
        while changed:
            changed = False
            for i, row in enumerate(cost):
                for j, price in enumerate(row):
                    if to_source[i] + price < to_sink[j] - 1e-9:
                        to_sink[j], from_source[j], changed = to_source[i] + price, i, True
                    if flow[i][j] and to_sink[j] - price < to_source[i] - 1e-9:
                        to_source[i], from_sink[i], changed = to_sink[j] - price, j, True
        end = min((j for j in range(len(capacity)) if capacity[j]), key=to_sink.__getitem__)
        path, j = [], end
        while True:
            i = from_source[j]
            path.append((i, j, 1))
            if from_sink[i] < 0:
                break
            j = from_sink[i]
            path.append((i, j, -1))
        amount = min([supply[i], capacity[end], *(flow[a][b] for a, b, way in path if way < 0)])
        for a, b, way in path:
            flow[a][b] += way * amount
        supply[i] -= amount
        capacity[end] -= amount
    return flow


def assign_blocks(blocks: list[tuple[int, int, int]], shards: int) -> dict[tuple[int, int], int]:
    """New shard of each block, given as ``(old shard, block, bytes)``, with nearly equal bytes a shard."""
    old = sorted({b[0] for b in blocks} | set(range(shards)))
    held = defaultdict(int)
    for shard, _, size in blocks:
        held[shard] += size
    total = sum(held.values())
    capacity = [total // shards + (i < total % shards) for i in range(shards)]
    stay = [[0.0 if shard == new else 1.0 for new in range(shards)] for shard in old]
    flow = dict(zip(old, cheapest_flow([held[shard] for shard in old], capacity, stay)))
    placed: dict[tuple[int, int], int] = {}
    rest, last = [], total // 20
    for shard, block, size in sorted(blocks, key=lambda b: (b[2], b[:2])):
        if size <= last:  # a twentieth of the bytes, in the smallest blocks
            last -= size
            rest.append((shard, block, size))
            continue
        break
    later = {b[:2] for b in rest}
    for shard, block, size in sorted(blocks, key=lambda b: (-b[2], b[:2])):
        if (shard, block) not in later:
            new = max(range(shards), key=lambda j: (flow[shard][j], j == shard))
            flow[shard][new] -= size
            capacity[new] -= size
            placed[shard, block] = new
    for shard, block, size in reversed(rest):
        stays = shard < shards and capacity[shard] >= size
        new = shard if stays else max(range(shards), key=capacity.__getitem__)
        capacity[new] -= size
        placed[shard, block] = new
    return placed


def reshard(documents: DataFrame, present: str, shards: int = 16) -> DataFrame:
    """``documents`` in shards of nearly equal size, with ``shard`` and ``slot`` added.

    ``present`` names the column with a row's shard so far, from 0. A row's size
    is its text's UTF-8 bytes (none for null) plus one. ``slot`` numbers the rows
    of a shard from 0 without gaps. Shards that gain or lose rows are written to
    the shared folder, one sub-folder each, and read back; others stay as they
    are. Columns named shard or slot are replaced; rows that repeat are kept.
    """
    spark = documents.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    block = F.pmod(F.xxhash64("doc_id", size), F.lit(BLOCKS)).cast("int")
    rows = (documents.withColumnRenamed(present, "_old") if present in ("shard", "slot")
            else documents.withColumn("_old", F.col(present)))
    rows = rows.drop("shard", "slot").withColumn("_old", F.col("_old").cast("int")).withColumn("_block", block)
    found = rows.groupBy("_old", "_block").agg(F.sum(size).alias("bytes"), F.count("*").alias("rows")).collect()
    placed = assign_blocks([(r["_old"], r["_block"], r["bytes"]) for r in found], shards)
    next_slot, plan = [0] * shards, []
    for r in sorted(found, key=lambda r: (r["_old"], r["_block"])):
        new = placed[r["_old"], r["_block"]]
        plan.append((r["_old"], r["_block"], new, next_slot[new]))
        next_slot[new] += r["rows"]
    changed = {x for old, _, new, _ in plan if old != new for x in (old, new)}
    plan = spark.createDataFrame(plan, "_old int, _block int, shard int, _first long")
    placed_rows = rows.join(F.broadcast(plan), ["_old", "_block"])  # one row a block

    def numbered(part: DataFrame) -> DataFrame:
        # A range of blocks to a task: the window and the writer need no other exchange.
        within = F.row_number().over(Window.partitionBy("shard", "_first").orderBy("doc_id")) - 1
        return (part.repartitionByRange("shard", "_first").withColumn("slot", F.col("_first") + within)
                .drop("_old", "_block", "_first"))

    path = run_dir(spark, "resharding")
    moved = numbered(placed_rows.where(F.col("shard").isin(list(changed))))
    moved.write.partitionBy("shard").parquet(path)
    files = spark.read.schema(moved.schema).parquet(path).select(*moved.columns)
    untouched = set(range(shards)) - changed
    return files.unionByName(numbered(placed_rows.where(F.col("shard").isin(list(untouched))))) if untouched else files
