"""Merge-on-read upsert tables with one row per key and a write cost proportional to the load size.

Random keys touch every date and every hash bucket, so no layout makes rewriting cheap. Instead each
load adds a part containing only its keys' rows, and readers merge the parts. Sixteen parts at one
level are compacted into one at the next, so each row is rewritten only a few times and a reader
scans only a few dozen parts.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cartlake.sources.revised import SnapshotTable

PARTS_PER_FOLD = 16

CombineFunc = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class UpsertTable:
    """A table reduced to a row per key by ``combine``, which must be associative and commutative."""

    parts: SnapshotTable
    combine: CombineFunc

    def exists(self) -> bool:
        return self.parts.exists()

    def read(self) -> DataFrame:
        df = self.parts.read().drop("part")
        return self.combine(df).select(df.columns)

    def merge(self, updates_df: DataFrame, load_id: str) -> None:
        """Upsert a load's rows atomically and idempotently."""
        self.parts.replace(self._part(updates_df, 0), load_id=load_id)
        for level in count():
            to_compact = {
                part for part in self.parts.partitions() if part.startswith(f"{level}-")
            }
            if len(to_compact) < PARTS_PER_FOLD:
                break
            self.parts.replace(
                self._part(self.parts.read(to_compact).drop("part"), level + 1),
                to_compact,
            )

    def _part(self, df: DataFrame, level: int) -> DataFrame:
        return self.combine(df).withColumn("part", lit(f"{level}-{uuid.uuid4().hex}"))
