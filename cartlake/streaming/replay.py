"""Replay historical data through a streaming job in its original arrival order.

Used to backfill a new streaming table from an export before it goes live.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from cartlake.session import new_scratch_path
from cartlake.sources.folders import Location


class Replay:
    """Expose ``df`` as a ``stream``, in ``num_batches`` equal time ranges of ``arrival_col``."""

    def __init__(self, df: DataFrame, arrival_col: str, num_batches: int = 3):
        spark = df.sparkSession
        self._folder = Location(spark, new_scratch_path(spark))
        self._folder.make_folder()
        self.stream = spark.readStream.schema(df.schema).parquet(self._folder.path)

        micros = unix_micros(arrival_col)
        min_ts, max_ts = df.agg(
            zeroifnull(F.min(micros)), zeroifnull(F.max(micros))
        ).first()
        span = (max_ts - min_ts) // num_batches + 1

        def get_batch(start: int) -> DataFrame:
            bounds = (timestamp_micros(lit(ts)) for ts in (start, start + span - 1))
            return df.where(col(arrival_col).between(*bounds))

        self.waiting = [get_batch(start) for start in range(min_ts, max_ts + 1, span)]

    def release(self) -> None:
        """Append the next pending batch, if any, to the stream's source directory."""
        if self.waiting:
            self.waiting.pop(0).write.parquet(self._folder.path, mode="append")


def run_replays(
    replays: Sequence[Replay], *jobs: Callable[..., StreamingQuery]
) -> None:
    """Run ``jobs``, which must accept an ``interval`` argument, until all replays are exhausted.

    The jobs stop after each batch and resume from their checkpoints.
    """
    while any(replay.waiting for replay in replays):
        for replay in replays:
            replay.release()
        for query in [job(interval=None) for job in jobs]:
            query.awaitTermination()
