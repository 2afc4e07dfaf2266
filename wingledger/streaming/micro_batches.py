"""Shared ``foreachBatch`` setup for exactly-once micro-batch processing."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wingledger.plans.warehouse import Warehouse
from wingledger.sources.tables import MicroBatch


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, MicroBatch], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``process_batch``.

    After a failure Spark replays the last micro-batch with the same ID, so handlers must be idempotent: either
    pass the ``MicroBatch`` to the target tables, which then skip replays, or make a write that is safe to repeat.
    Handlers of streaming aggregations must do the latter, as Spark only commits state when the rows are consumed.
    """
    batch_counter = count()

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(
            batch_df,
            MicroBatch(
                query_id or name, batch_id, may_be_replay=next(batch_counter) == 0
            ),
        )

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(run_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/_checkpoints/{name}"
    ).start()
