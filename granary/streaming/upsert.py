"""Apply change rows as a stream to a keyed target.

Change files arrive in a folder in any order and any batch size.  Structured
Streaming reads them with an explicit schema and hands each micro-batch to a
keyed upsert, which rewrites only the parts of the target that it changes:

* the streaming checkpoint records a batch as done only after that write,
  so a stop before it makes Spark deliver the same batch again;
* the upsert is idempotent (a row replaces a stored one only when its stamp
  is not older), so a batch applied twice leaves the same table.

No watermark is set: a backdated or re-extracted row must never be dropped for
being late, and the upsert keeps state in the target table, not in the stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from granary.operators.ingest import merge_into
from granary.sources.keyed_target import KeyedTarget


def apply_batch(target: KeyedTarget, batch: DataFrame, batch_id: int | None = None) -> None:
    """Merge one micro-batch into the target; its load cursor stays as it was."""
    merge_into(target, batch)


def stream_upsert(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    target: KeyedTarget,
    checkpoint: str,
    files_per_batch: int | None = None,
    project=None,
) -> DataFrame:
    """Read every change file under ``source_dir`` as a stream into ``target``; return the target.

    ``trigger(availableNow=True)`` processes what is there and stops, so the
    same job runs on a schedule and resumes from ``checkpoint`` each time.
    ``project`` optionally maps the read frame (for example to trim codes).
    """
    reader = spark.readStream.schema(schema)
    # A pattern that matches just this name: the stream then takes a single file as well as a folder.
    folder, name = os.path.split(source_dir.rstrip("/"))
    if name[0].isalnum():
        source_dir = f"{folder}/[{name[0]}]{name[1:]}"
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    changes = reader.parquet(source_dir)
    if project is not None:
        changes = project(changes)
    query = (
        changes.writeStream.foreachBatch(lambda df, bid: apply_batch(target, df, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return target.current()
