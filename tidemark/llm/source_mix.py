"""Mixing sources to target weights through a hypergeometric splitting tree.

Each source's documents are dealt into blocks by a hash. A source's target says
how many words the mix takes of it; blocks are drawn in a random order, each at
most once per pass, until the target is reached, and the last block is cut at
the word where it is. A binary tree then splits the drawn blocks among the
output shards: at each node the number of blocks per source that go left is one
draw of the multivariate hypergeometric distribution, so every shard is an exact
random sample of the mix and no block is given twice. Rows are shuffled inside
their shard by a random key.

Only totals reach the driver: a row for each source and ``BLOCKS`` rows for all
blocks together. Half of these are shared equally among the sources and half by
their documents, so that no block of a huge source is large.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.quality_rules import SPACE
from tidemark.llm.tables import write_once

BLOCKS = 1 << 14


@dataclass(frozen=True)
class Recipe:
    """``weights`` go round the sources in code point order, null last. The mix takes ``share``
    of all words, and at most ``passes`` times those of a source."""

    weights: tuple[float, ...] = (5, 2, 1)
    share: float = 1.5
    passes: int = 2
    shards: int = 16
    seed: int = 20


def targets(sizes: list[int], recipe: Recipe) -> list[float]:
    """Words to take of each source: in proportion to its weight, but stopped at ``passes`` times
    its size, with the excess shared again among the others."""
    weights = [recipe.weights[i % len(recipe.weights)] for i in range(len(sizes))]
    out, free, left = [0.0] * len(sizes), set(range(len(sizes))), recipe.share * sum(sizes)
    while free:
        per_weight = left / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * per_weight >= recipe.passes * sizes[i]]
        for i in full or free:
            out[i] = float(recipe.passes * sizes[i]) if full else weights[i] * per_weight
        if not full:
            break
        left -= sum(out[i] for i in full)
        free -= set(full)
    return out


def split(counts: np.ndarray, shards: int, random: np.random.Generator) -> list[np.ndarray]:
    """Blocks per source for each of ``shards`` shards, which get equal numbers of blocks (or one more)."""
    if shards == 1:
        return [counts]
    half = shards // 2
    drawn = int(counts.sum()) * half // shards
    left = random.multivariate_hypergeometric(counts, drawn, method="marginals") if len(counts) else counts
    return split(left, half, random) + split(counts - left, shards - half, random)


def _block_counts(rows: list[int]) -> list[int]:
    """Blocks for each source, given its number of rows."""
    total = sum(rows)
    return [min(n, 1 + int(BLOCKS / 2 * (n / total + 1 / len(rows)))) for n in rows]


def _order(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _draws(blocks: list, recipe: Recipe) -> tuple[list[tuple], list[tuple]]:
    """Rows ``source, block, pass, shard, cut`` (words to take of a block that is cut, else null)
    and ``source, source_size, target``."""
    by_source: dict[str | None, list] = {}
    for row in sorted(blocks, key=lambda r: (r.source is None, (r.source or "").encode(), r.block)):
        by_source.setdefault(row.source, []).append((row.block, row.size))
    sizes = [sum(size for _, size in own) for own in by_source.values()]
    wanted = targets(sizes, recipe)
    random = np.random.default_rng(recipe.seed)
    drawn: list[list[tuple]] = []
    for own, target in zip(by_source.values(), wanted):
        left, taken = round(target), []
        for turn in range(recipe.passes):
            for i in random.permutation(len(own)).tolist():
                block, size = own[i]
                if left > 0 and size:
                    taken.append((block, turn, None if size <= left else left))
                    left -= min(size, left)
        random.shuffle(taken)
        drawn.append(taken)
    shards = split(np.array([len(x) for x in drawn], dtype=np.int64), recipe.shards, random)
    draws = []
    for i, (source, taken) in enumerate(zip(by_source, drawn)):
        owner = np.repeat(np.arange(recipe.shards), [int(shard[i]) for shard in shards]).tolist()
        draws += [(source, block, turn, shard, cut) for (block, turn, cut), shard in zip(taken, owner)]
    return draws, list(zip(by_source, sizes, wanted))


def mixed_documents(documents: DataFrame, recipe: Recipe = Recipe()) -> DataFrame:
    """``documents`` with ``size, source_size, target, taken, draws`` added.

    A size counts words (runs of characters other than ASCII white space; none
    in a null text). ``draws`` lists each time the mix takes the document:
    ``pass, shard, taken`` with the words taken, which are fewer than ``size``
    only for the document at which its source reaches its target. A document
    that the mix leaves out has no draws and ``taken`` 0. Columns of these
    names are replaced. Rows that repeat id and text are taken alike.
    """
    spark = documents.sparkSession
    bare = F.btrim("text", F.lit(SPACE))
    size = F.when(bare != "", F.size(F.split(bare, "[\\x20\\x09-\\x0D]+"))).otherwise(0).cast("long")
    narrow = write_once(documents.withColumn("size", size).select("source", "size", _order(recipe.seed).alias("_order")), "source_mix/sizes")
    held = narrow.groupBy("source").agg(F.count("*").alias("n")).collect()
    dealt = dict(zip([r.source for r in held], _block_counts([r.n for r in held])))
    by_source = spark.createDataFrame(list(dealt.items()), "_of string, _blocks int")
    with_block = lambda df: (df.join(by_source, df["source"].eqNullSafe(F.col("_of")), "left")
                             .withColumn("_block", F.pmod("_order", "_blocks").cast("int")).drop("_of", "_blocks"))
    narrow = with_block(narrow)
    blocks = narrow.groupBy("source", F.col("_block").alias("block")).agg(F.sum("size").alias("size")).collect()
    draws, sources = _draws(blocks, recipe)
    draws = spark.createDataFrame(draws, "source string, _block int, pass int, shard int, cut long")
    sources = spark.createDataFrame(sources, "source string, source_size long, target double")

    # In a block that is cut, the order at which the cut falls and the words left for it there.
    cut = draws.where("cut is not null").select(F.col("source").alias("_s"), F.col("_block").alias("_b"), "pass", "cut")
    inside = narrow.join(F.broadcast(cut), narrow["source"].eqNullSafe(F.col("_s")) & (F.col("_block") == F.col("_b")))
    by_order = inside.groupBy("_s", "_b", "pass", "cut", "_order").agg(F.max("size").alias("size"), F.sum("size").alias("all"))
    before = F.sum("all").over(Window.partitionBy("_s", "_b", "pass").orderBy("_order")) - F.col("all")
    edge = (by_order.withColumn("rest", F.col("cut") - before).where("rest > 0 and rest <= all")
            .select("_s", "_b", F.col("pass").alias("_p"), F.col("_order").alias("edge"), F.least("rest", "size").alias("rest")))
    plan = (draws.join(F.broadcast(edge), draws["source"].eqNullSafe(F.col("_s")) & (draws["_block"] == F.col("_b"))
                       & (draws["pass"] == F.col("_p")), "left")
            .groupBy("source", "_block").agg(F.collect_list(F.struct("pass", "shard", "edge", "rest")).alias("draws")))
    plan = plan.withColumnsRenamed({"source": "_ds", "_block": "_db"})
    sources = sources.withColumnRenamed("source", "_ss")
    taken = lambda d: (F.when(d["edge"].isNull() | (F.col("_order") < d["edge"]), F.col("size"))
                       .when(F.col("_order") == d["edge"], F.least(d["rest"], "size")).otherwise(0))
    rows = with_block(documents.drop("source_size", "target", "taken", "draws").withColumn("size", size).withColumn("_order", _order(recipe.seed)))
    return (rows.join(plan, rows["source"].eqNullSafe(F.col("_ds")) & (rows["_block"] == F.col("_db")), "left")
            .join(sources, rows["source"].eqNullSafe(F.col("_ss")), "left")
            .withColumn("draws", F.filter(F.transform(
                F.coalesce("draws", F.array().cast("array<struct<pass:int,shard:int,edge:bigint,rest:bigint>>")),
                lambda d: F.struct(d["pass"].alias("pass"), d["shard"].alias("shard"), taken(d).cast("long").alias("taken"))),
                lambda d: d["taken"] > 0))
            .withColumn("taken", F.aggregate("draws", F.lit(0).cast("long"), lambda total, d: total + d["taken"]))
            .drop("_order", "_block", "_ds", "_db", "_ss"))


def mix(documents: DataFrame, recipe: Recipe = Recipe()) -> DataFrame:
    """The mix itself, with the columns of ``documents``: a row for each time a document is taken,
    shuffled within its shard; shards follow one another.

    Documents stay whole: the one at which a source reaches its target is taken
    if at least half of it was due.
    """
    drawn = mixed_documents(documents, recipe).select(*[F.col(c) for c in documents.columns], F.col("size").alias("_size"),
                                                      F.explode("draws").alias("_draw"))
    key = F.xxhash64(F.lit(recipe.seed + 1), "_draw.pass", "doc_id", "text")
    return (drawn.where(2 * F.col("_draw.taken") >= F.col("_size")).withColumn("_key", key)
            .repartitionByRange("_draw.shard", "_key").sortWithinPartitions("_draw.shard", "_key").select(*documents.columns))
