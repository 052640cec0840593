"""Start streaming queries that write each micro-batch to lake tables exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartlake.sources.lake import Lake

FLUSH_INTERVAL = "20 seconds"
# For jobs where every micro-batch appends a part to a table or scans a few date partitions.
MERGE_INTERVAL = "10 minutes"


def start(
    stream_df: DataFrame,
    lake: Lake,
    job: str,
    write: Callable[[DataFrame, str], object],
    interval: str | None,
    cache: bool = True,
) -> StreamingQuery:
    """Start a streaming query that calls ``write(batch_df, load_id)`` every ``interval``.

    If ``interval`` is None, the query processes all available data and then stops.

    After a crash, Spark replays the last batch with the same load ID, which lets the tables detect
    the retry. The load ID includes the query ID, so a query with a fresh checkpoint never reuses
    another query's load IDs. Streaming aggregations emit only the rows that changed.

    ``cache`` avoids re-reading from the broker when ``write`` uses a batch more than once.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        try:
            write(
                batch_df.persist() if cache else batch_df,
                f"{job}-{query_id}-{batch_id}",
            )
        finally:
            batch_df.unpersist()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", lake.progress_path(job))
        .trigger(**trigger)
        .foreachBatch(write_batch)
        .start()
    )
