"""The person edit feed applied as a stream.

Each micro-batch merges its edits in change-id order into the versioned store and commits a
new generation that records the stream's and the batch's id. A batch replayed after a failure
finds its ids already committed and is skipped, or writes its rejects anew if it had not been
committed, so no edit is applied or quarantined twice.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from custodia.operators.changes import merge_changes
from custodia.operators.versioned_store import VersionedStore
from custodia.schemas import PERSON_CHANGES_SCHEMA
from custodia.session import read_text


def read_change_stream(spark: SparkSession, landing_dir: str, glob: str = "*",
                       max_files_per_trigger: int | None = None,
                       recursive: bool = False) -> DataFrame:
    """The edit feed as a stream of Parquet files in ``landing_dir`` matching ``glob``
    (``recursive`` also finds files in sub-folders)."""
    reader = (spark.readStream.format("parquet").schema(PERSON_CHANGES_SCHEMA)
              .option("pathGlobFilter", glob))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(landing_dir)


def apply_change_stream(spark: SparkSession, stream: DataFrame, store: VersionedStore,
                        rejects_path: str, checkpoint: str, interval: str = "30 seconds",
                        available_now: bool = False) -> StreamingQuery:
    """Start applying the edit stream to ``store``; rejected edits are appended to
    ``rejects_path`` with their reason."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Batch numbers start again when a checkpoint is lost; the id in its metadata is new then.
        run = json.loads(read_text(spark, f"{checkpoint.rstrip('/')}/metadata"))["id"]
        state = store.state()
        if state.get("stream") == run and int(state.get("stream_batch", -1)) >= batch_id:
            return
        vt = store.load(touching=batch)
        new, rejects = merge_changes(vt, batch, order="arrival")
        rejects.write.mode("overwrite").parquet(f"{rejects_path}/batch={run}-{batch_id}")
        store.commit(new, meta={"stream": run, "stream_batch": batch_id})

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=interval)
    return writer.start()
