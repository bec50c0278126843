"""Exactly-once streaming writes to the warehouse."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aneroid.warehouse import Change, ConcurrentChange, Warehouse
from aneroid.warehouse.edits import compact_small_folders

log = logging.getLogger(__name__)

MAX_FOLDERS_PER_PARTITION = 12

_MAX_CONFLICT_RETRIES = 3


def start_stream(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[Change, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that processes each micro-batch of `stream_df` in one warehouse transaction.

    The batch ID is committed together with its rows, so a batch replayed after a restart changes nothing. A batch that
    conflicts with another job is retried. The stream triggers at an interval such as `every="1 minute"`, or by default
    processes the available data and stops. Its checkpoint is stored in the warehouse under `name`. Small folders are
    compacted as the stream runs, so the folder count does not grow with the number of batches.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.change() as change:
            last_batch_id = change.note(f"stream/{name}")
            if last_batch_id is None or batch_id > last_batch_id:
                process_batch(change, batch_df)
                for table in change.appended_to.values():
                    compact_small_folders(change, table, MAX_FOLDERS_PER_PARTITION)
                change.record(f"stream/{name}", batch_id)
            elif batch_id == last_batch_id:
                # Stateful streams save their state only if the batch is computed.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"the checkpoint of {name} is at batch {batch_id}, behind the warehouse's {last_batch_id}"
                )

    def commit_with_retries(batch_df: DataFrame, batch_id: int) -> None:
        for _ in range(_MAX_CONFLICT_RETRIES):
            try:
                return commit_batch(batch_df, batch_id)
            except ConcurrentChange as conflict:
                log.warning("%s applies batch %d again; %s", name, batch_id, conflict)
        return commit_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(commit_with_retries)
        .outputMode("update")
        .option("checkpointLocation", f"{warehouse.root.path}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
