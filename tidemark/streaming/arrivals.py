"""Drops records that a stream has delivered before, at a bit of state per record.

A stream over overlapping dumps brings some records twice, days apart. To count
each once, a job must know all offsets that it has seen. They are kept in blocks
of neighbouring offsets: a block's state is a bitmap, or a list while it has few
records. Late records find their bit whenever they come; nothing expires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType, TimestampType

from tidemark.schemas import RECORD_KEY

#: Offsets of a block: 2 to this power. A bitmap of them takes 4 KB.
BLOCK_BITS = 15


def _first_seen(bits: int, columns: list[str]):
    """For one block: the rows whose offset is new, and its offsets so far as state."""
    import numpy as np  # in the function, so that it reaches workers with it

    size = 1 << bits

    def first_seen(key, parts, state):
        seen = np.zeros(size, dtype=bool)
        if state.exists:
            held = state.get[0]
            if len(held) == size // 8:
                seen = np.unpackbits(np.frombuffer(held, np.uint8), bitorder="little").view(bool)
            else:
                seen[np.frombuffer(held, np.uint16)] = True
        for part in parts:
            place = part["offset"].to_numpy() & (size - 1)
            _, first = np.unique(place, return_index=True)
            new = first[~seen[place[first]]]
            seen[place] = True
            yield part.iloc[new][columns]
        places = np.flatnonzero(seen)
        few = 2 * len(places) < size // 8
        state.update((places.astype(np.uint16).tobytes() if few else np.packbits(seen, bitorder="little").tobytes(),))

    return first_seen


# Pandas turns a column of whole numbers with nulls into floats and cuts far-off
# times, so both travel as text.

def _packed(name: str, kind: DataType) -> Column:
    if isinstance(kind, TimestampType):
        return F.unix_micros(name).cast("string")
    return F.col(name).cast("string") if isinstance(kind, LongType) else F.col(name)


def _unpacked(name: str, kind: DataType) -> Column:
    if isinstance(kind, TimestampType):
        return F.timestamp_micros(F.col(name).cast("long"))
    return F.col(name).cast(kind)


def first_arrivals(records: DataFrame) -> DataFrame:
    """Each record of a table or stream once, with all its columns.

    On a stream, the state is a checkpointed bitmap per block of offsets.
    """
    if not records.isStreaming:
        return records.dropDuplicates(RECORD_KEY)
    carried = [field for field in records.schema if field.name not in RECORD_KEY]
    text = (LongType, TimestampType)
    schema = StructType([records.schema[name] for name in RECORD_KEY] + [
        StructField(f.name, StringType() if isinstance(f.dataType, text) else f.dataType) for f in carried])
    block = F.shiftright("offset", BLOCK_BITS).alias("_block")
    new = (records.select(*RECORD_KEY, *[_packed(f.name, f.dataType).alias(f.name) for f in carried], block)
           .groupBy("topic", "partition", "_block")
           .applyInPandasWithState(_first_seen(BLOCK_BITS, schema.names), schema, "offsets binary", "append", GroupStateTimeout.NoTimeout))
    return new.select(*[F.col(f.name) if f.name in RECORD_KEY else _unpacked(f.name, f.dataType).alias(f.name)
                        for f in records.schema])
