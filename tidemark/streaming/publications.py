"""Subscribing to a topic folder that publishers write to.

A publication can take several tries, and each leaves files. What counts is the
mark that a finished try sets. The subscription is therefore a stream of marks:
its state has the numbers of the publications seen, and each micro-batch reads
the files behind the new ones. A publication arrives once and whole, however
often it was tried and however its messages were spread over files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import ENVELOPE
from tidemark.sources.topics import publication_path, read_publications
from tidemark.streaming.merged import MERGE_EVERY, MergedTable
from tidemark.streaming.run import FINISHED, batch_writer, finished_attempts, run


def run_subscription(spark: SparkSession, folder: str, target: str, checkpoint: str, schema=ENVELOPE,
                     max_publications: int | None = None, run_seconds: float | None = None,
                     progress: list | None = None) -> DataFrame:
    """Deliver the messages of every publication in ``folder`` once into a table, and return it.

    ``max_publications`` limits a micro-batch. The folder must hold a finished
    publication before the first start; otherwise the result is empty.
    """
    table = MergedTable(spark, target, schema)
    if finished_attempts(spark, folder, "publish_id").isEmpty():
        return table.read()
    marks = spark.readStream.schema(FINISHED).option("recursiveFileLookup", "true")
    if max_publications:
        marks = marks.option("maxFilesPerTrigger", str(max_publications))
    new = marks.parquet(f"{folder.rstrip('/')}/_finished_publish_id").dropDuplicates(["number"])

    def deliver(batch: DataFrame, batch_id: int) -> None:
        paths = [publication_path(folder, mark.number, mark.attempt) for mark in batch.collect()]
        table.append(read_publications(spark, folder, schema, paths), batch_id)
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            table.merge()

    run(batch_writer(new, deliver, checkpoint, output_mode="append"), run_seconds, progress)
    return table.read()
