"""Exact copies of documents, found by fingerprints that compose.

The fingerprint of a text is a polynomial in its UTF-8 bytes modulo two primes.
A chunk's polynomial, shifted by the number of bytes after the chunk, is a
summand of the whole text's, so the chunks of a huge document are hashed by
many tasks and simply added. Equal fingerprints and lengths only nominate
copies: their texts are then compared chunk by chunk with one text of the
group, and texts that differ form a group of their own in the next pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import write_once

#: Prime moduli below 2**31 and their bases: sums of a chunk's products fit 64 bits.
PRIMES = ((2147483647, 911382323), (2147483629, 972663749))
CHUNK = 1 << 20
BLOCK = 1000
#: Groups that can be dealt into blocks: their list is small enough for every task.
DEALT = 1 << 17


def _hash_chunks(primes: tuple[tuple[int, int], ...], chunk: int):
    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = []
        for prime, base in primes:
            column = np.ones(chunk, dtype=np.uint64)
            done = 1
            while done < chunk:  # doubling: the next powers are the known ones times base**done
                more = min(done, chunk - done)
                column[done:done + more] = column[:more] * np.uint64(pow(base, done, prime)) % np.uint64(prime)
                done += more
            powers.append(column[::-1])
        for batch in batches:
            after = batch.column("after").to_pylist()
            sums: list[list[int]] = [[] for _ in primes]
            for body, rest in zip(batch.column("chunk"), after):
                data = np.frombuffer(body.as_buffer(), dtype=np.uint8).astype(np.uint64) + np.uint64(1)
                for out, column, (prime, base) in zip(sums, powers, primes):
                    value = int(np.dot(data, column[chunk - len(data):])) % prime if len(data) else 0
                    out.append(value * pow(base, rest, prime) % prime if rest else value)
            columns = [c for c in batch.schema.names if c not in ("chunk", "after")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), *(pa.array(s, pa.int64()) for s in sums)],
                names=[*columns, "print_a", "print_b"])
    return hash_chunks


def fingerprints(documents: DataFrame, chunk: int = CHUNK,
                 primes: tuple[tuple[int, int], ...] = PRIMES) -> DataFrame:
    """``doc_id, text_sha256, bytes, print_a, print_b`` for each row; a null text is empty."""
    body = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(body, 256).alias("text_sha256"),
                             F.octet_length(body).cast("long").alias("bytes"), body.alias("body"))
    prints = _hash_chunks(primes, chunk)
    own = "doc_id long, text_sha256 string, bytes long, "
    whole = (texts.where(F.col("bytes") <= chunk).withColumnRenamed("body", "chunk")
             .withColumn("after", F.lit(0).cast("long")).mapInArrow(prints, own + "print_a long, print_b long"))
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(chunk).cast("long")))
    parts = (texts.where(F.col("bytes") > chunk)
             .withColumn("row", F.monotonically_increasing_id()).withColumn("start", start)
             .select("doc_id", "text_sha256", "bytes", "row",
                     F.substring("body", F.col("start").cast("int") + 1, F.lit(chunk)).alias("chunk"),
                     F.greatest(F.col("bytes") - F.col("start") - chunk, F.lit(0)).alias("after"))
             .repartition("row", "after"))
    added = (parts.mapInArrow(prints, own + "row long, print_a long, print_b long")
             .groupBy("row", "doc_id", "text_sha256", "bytes")
             .agg(*[(F.sum(c) % prime).alias(c) for c, (prime, _) in zip(("print_a", "print_b"), primes)]))
    return whole.unionByName(added.drop("row"))


def _chunks(texts: DataFrame, chunk: int) -> DataFrame:
    """Texts as rows of one chunk each; an empty text is one empty chunk."""
    starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(chunk))
    return texts.withColumn("at", F.explode(starts)).withColumn("text", F.substring("text", F.col("at"), F.lit(chunk)))


def _with_group(rows: DataFrame, groups: DataFrame, keys: list[str], large: int, how: str = "inner") -> DataFrame:
    """``rows`` joined with their group; those of a group of more than ``large`` rows (``n``) meet it in many tasks.

    The block that a row is dealt to is part of the join's key, and such a group is there once for each.
    """
    blocks = F.when(F.col("n") > large, F.ceil(F.col("n") / BLOCK)).otherwise(1)
    hot = groups.where(F.col("n") > large).select(*keys, blocks.alias("_blocks"))
    dealt = rows.join(F.broadcast(hot), keys, "left").withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text_sha256"), F.coalesce("_blocks", F.lit(1)))).drop("_blocks")
    return dealt.join(groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))), [*keys, "block"], how)


def _differing(texts: DataFrame, keys: list[str], chunk: int, large: int, turn: int) -> DataFrame:
    """``doc_id, text_sha256`` of texts that differ from the one text chosen for their ``keys``."""
    chosen = write_once(texts.groupBy(*keys).agg(F.max_by("text_sha256", F.struct("doc_id", "text_sha256")).alias("chosen"),
                                                 F.count("*").alias("n")), f"exact_copies/chosen-{turn}")
    members = _with_group(texts, chosen, keys, large)
    # A large group's chosen text is read once for each of its blocks.
    blocks = F.when(F.col("n") > large, F.ceil(F.col("n") / BLOCK)).otherwise(1)
    leader = (members.where(F.col("text_sha256") == F.col("chosen"))
              .groupBy(*keys, "n").agg(F.first("text").alias("text"))
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))))
    by = [*keys, "block", "at"]
    return (_chunks(members.select(*keys, "block", "doc_id", "text_sha256", "text"), chunk)
            .join(_chunks(leader.select(*keys, "block", "text"), chunk).withColumnRenamed("text", "other"), by, "left")
            .where(~F.col("text").eqNullSafe(F.col("other"))).select("doc_id", "text_sha256").distinct())


def exact_copy_groups(documents: DataFrame, chunk: int = CHUNK,
                      primes: tuple[tuple[int, int], ...] = PRIMES) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Rows with the same text, unchanged, are one group; a null text counts as
    empty. The row with the largest doc_id stays. Rows that repeat that doc_id
    too are all marked as kept; rows without doc_id are never a group's choice
    unless none of its rows has one.
    """
    keys = ["bytes", "print_a", "print_b", "turn"]
    rows = write_once(fingerprints(documents, chunk, primes).withColumn("turn", F.lit(0)), "exact_copies/fingerprints")
    large = max(BLOCK, rows.count() // DEALT)  # fewer than DEALT groups can be larger
    several = write_once(rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1"), "exact_copies/several")
    nominated = _with_group(rows, several, keys, large).select("doc_id", "text_sha256", *keys).distinct()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("text_sha256", F.sha2("text", 256))
    same = texts["doc_id"].eqNullSafe(nominated["doc_id"]) & (texts["text_sha256"] == nominated["text_sha256"])
    texts = write_once(texts.join(nominated, same).select(nominated["doc_id"], nominated["text_sha256"], *keys, "text"),
                       "exact_copies/texts")
    turn = 0
    while True:
        differing = write_once(_differing(texts, keys, chunk, large, turn), f"exact_copies/differing-{turn}")
        if differing.isEmpty():
            break
        turn += 1
        again = differing.select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
        moved = lambda df: df["doc_id"].eqNullSafe(again["_id"]) & (df["text_sha256"] == again["_sha"])
        rows = (rows.join(again, moved(rows), "left")
                .withColumn("turn", F.when(F.col("_sha").isNotNull(), turn).otherwise(F.col("turn"))).drop("_id", "_sha"))
        texts = texts.join(again, moved(texts)).drop("_id", "_sha").withColumn("turn", F.lit(turn))
    groups = write_once(rows.groupBy(*keys).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
                        .where("n > 1"), "exact_copies/groups")
    return (_with_group(rows, groups, keys, large, "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("n", F.lit(1)).cast("long").alias("group_size"), "text_sha256")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))


def without_exact_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each text: the one with the largest doc_id."""
    groups = write_once(exact_copy_groups(documents).select("doc_id", "text_sha256", "kept"), "exact_copies/kept")
    this = F.sha2(F.coalesce(documents["text"], F.lit("")), 256)
    at = lambda rows: documents["doc_id"].eqNullSafe(rows["doc_id"]) & (this == rows["text_sha256"])
    single = documents.join(groups.where(~F.col("kept")).distinct(), at(groups), "left_anti")
    # Rows equal in id and text are all marked as kept; such rows are rare, and one of them stays.
    again = groups.where("kept").groupBy("doc_id", "text_sha256").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    if again.isEmpty():
        return single
    again = write_once(again, "exact_copies/repeated")
    repeated = documents.join(again, at(again), "left_semi").dropDuplicates(["doc_id", "text"])
    return single.join(again, at(again), "left_anti").unionByName(repeated)
