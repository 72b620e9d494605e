"""Streaming upsert of document rows into a current table.

Document rows arrive as Parquet files, in any order and any batch split. Each micro-batch is
merged into the stored current table (newest ``modified_at`` per id wins) by ``foreachBatch``.
A batch replayed after a restart, or read again by a new checkpoint, changes nothing when merged
again. So the final table equals that of one uninterrupted run, with no row lost or applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradebook.sources.upsert import CurrentTable, hadoop_fs


def start_document_merge(
    source: str,
    target: CurrentTable,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from ``source`` into ``target``.

    ``source`` is a folder of Parquet files, or one Parquet file, in which case its folder is
    watched for files of that name only.
    """
    reader = target.spark.readStream.schema(target.schema)
    fs, hpath = hadoop_fs(target.spark, source)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        reader = reader.option("pathGlobFilter", hpath.getName())
        source = hpath.getParent().toString()
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        target.merge(batch)

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_document_merge(source: str, target: CurrentTable, checkpoint: str) -> CurrentTable:
    """Process everything available in ``source`` and return ``target``."""
    query = start_document_merge(source, target, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return target
