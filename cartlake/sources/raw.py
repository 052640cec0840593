"""The raw layer: unmodified payloads, one per line, partitioned as ``topic=/date=/hour=``."""

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, when

from cartlake.schemas import TOPICS
from cartlake.sources.folders import Location
from cartlake.sources.tables import AppendTable

FOLDER_COLUMNS = ("topic", "date", "hour")
# Partition columns are strings, since ``hour=09`` and ``date=unknown`` must read back as written.
LINE_COLUMNS = dict.fromkeys(("payload", *FOLDER_COLUMNS), "string")


def get_input_files(lines_df: DataFrame) -> set[str]:
    """Return the input files of a raw layer scan as paths relative to the layer root."""
    depth = len(FOLDER_COLUMNS) + 1
    return {"/".join(unquote(uri).split("/")[-depth:]) for uri in lines_df.inputFiles()}


class RawLayer(AppendTable):
    """An append-only JSON Lines table, written by this library or by any other consumer.

    ``append`` writes each ``payload`` to the partition given by its row's topic, date and hour.
    """

    @classmethod
    def at(cls, folder: Location, name: str = "raw_lines") -> "RawLayer":
        return cls(
            name, folder, LINE_COLUMNS, FOLDER_COLUMNS, (), "text", {"lineSep": "\n"}
        )

    def lines(self, topics: Collection[str] = TOPICS) -> DataFrame:
        """Read non-empty lines as ``payload``, with the topic, date and hour partition columns."""
        return self.read(topics).where(col("payload") != "")

    def lines_in(self, files: Collection[str]) -> DataFrame:
        """Read non-empty lines from ``files``, given as paths relative to the layer root."""
        return self.read_files(files).where(col("payload") != "")

    def _write(self, df: DataFrame, load_id: str) -> None:
        # Text readers strip a BOM at the start of a file, so prepend a blank line to preserve it.
        payload = col("payload")
        bom_safe = when(payload.startswith("\ufeff"), concat(lit("\n"), payload))
        super()._write(df.withColumn("payload", bom_safe.otherwise(payload)), load_id)
