"""Removing files that this process has written to shared storage."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

_MADE: set[str] = set()


def made(path: str) -> str:
    """Note that this process makes the folder ``path``, so that it may remove it later."""
    _MADE.add(path)
    return path


def made_below(folder: str) -> list[str]:
    """What this process made inside ``folder``."""
    return [path for path in _MADE if path.startswith(folder.rstrip("/") + "/")]


def remove(spark: SparkSession, paths: Iterable[str]) -> None:
    """Remove those of ``paths`` that this process made; anything else stays."""
    jvm = spark.sparkContext._jvm
    for path in set(paths) & _MADE:
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
        _MADE.discard(path)
