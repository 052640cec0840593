"""Data lake layout: table definitions, storage locations and catalog names."""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from cartlake.schemas import QUARANTINE_COLUMNS, SILVER_COLUMNS, Columns
from cartlake.session import configure, new_scratch_path
from cartlake.sources import catalog
from cartlake.sources.folders import Location
from cartlake.sources.intake import RawFileTracker
from cartlake.sources.raw import RawLayer
from cartlake.sources.revised import SnapshotTable
from cartlake.sources.tables import AppendTable
from cartlake.sources.upserted import CombineFunc, UpsertTable

DEFAULT_DATABASE = "cartlake"
SILVER_TABLE = "silver_events"
MESSAGE_LINEAGE: Columns = {"message_id": "bigint"}

# Maps each column name to its data type and its dotted path in the payload.
PayloadFields = dict[str, tuple[str, str]]


class LayerLocation(NamedTuple):
    """A layer's base path, with one subdirectory per table, and its catalog database."""

    path: str
    database: str


class Lake:
    """A data lake defined by a root directory and a catalog database.

    ``raw_path``, ``silver`` and ``gold`` override the locations of those layers. If ``gold`` is
    set, its tables are also published as plain ``date=`` partitions. ``lineage`` lists input
    columns, such as a message id, to carry through to the silver and quarantine tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = DEFAULT_DATABASE,
        raw_path: str | None = None,
        lineage: Columns | None = None,
        silver: LayerLocation | None = None,
        gold: LayerLocation | None = None,
    ):
        self.spark = configure(spark)
        self.root = Location(spark, root)
        self.database = database
        self.silver_place, self.gold_place = silver, gold
        for location in filter(None, (LayerLocation(root, database), silver, gold)):
            catalog.create_database(location.database, Location(spark, location.path))
        self._lineage = lineage or {}
        raw_folder = Location(spark, raw_path) if raw_path else self.root / "raw"
        self.raw = RawLayer.at(raw_folder, self.qualified("raw_lines"))
        _, self.silver_folder = self._address(SILVER_TABLE, silver)
        quarantine_cols = self._lineage | QUARANTINE_COLUMNS
        self.quarantine = self.append_table(
            "quarantine", quarantine_cols, ["topic"], place=silver
        )

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        lineage: Columns | None = None,
        root: str | None = None,
    ) -> "Lake":
        """Create an empty lake, by default in the session's shared checkpoint directory."""
        database = f"cartlake_{uuid.uuid4().hex}"
        return cls(spark, root or new_scratch_path(spark), database, lineage=lineage)

    @property
    def silver(self) -> AppendTable:
        """The wide event table, including all columns added through schema evolution."""
        added_columns = {
            name: data_type for name, (data_type, _) in self.added_fields().items()
        }
        columns = self._lineage | SILVER_COLUMNS | added_columns
        return self.event_table(SILVER_TABLE, columns, self.silver_place)

    def added_fields(self) -> PayloadFields:
        fields_dir = self.silver_folder / "_fields"
        latest_file = max(fields_dir.names(), default=None)
        fields = fields_dir.read_record(latest_file) if latest_file else {}
        return {name: tuple(definition) for name, definition in fields.items()}

    def add_fields(self, fields: PayloadFields) -> None:
        """Extend the silver schema for later loads and readers. Columns cannot be redefined."""
        existing = self.added_fields()
        used_names = {name.lower() for name in self.silver.columns}
        new = {
            name: field for name, field in fields.items() if existing.get(name) != field
        }
        if conflicts := sorted(name for name in new if name.lower() in used_names):
            raise ValueError(
                f"Silver already has other columns named {', '.join(conflicts)}."
            )
        if new:
            (self.silver_folder / "_fields").write_record(
                f"{len(existing):06d}.json", existing | new
            )

    def qualified(self, table_name: str) -> str:
        return f"{self.database}.{table_name}"

    def append_table(
        self,
        name: str,
        columns: Columns,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
        place: LayerLocation | None = None,
    ) -> AppendTable:
        return AppendTable(*self._address(name, place), columns, partition_by, sort_by)

    def event_table(
        self, name: str, columns: Columns, place: LayerLocation | None = None
    ) -> AppendTable:
        """Return a table partitioned by date and hour, sorted by topic for page skipping."""
        return self.append_table(name, columns, ["date", "hour"], ["topic"], place)

    def revised_table(
        self, name: str, columns: Columns, place: LayerLocation | None = None
    ) -> SnapshotTable:
        return SnapshotTable(
            *self._address(name, place), columns, published=place is not None
        )

    def upserted_table(
        self, name: str, columns: Columns, combine: CombineFunc
    ) -> UpsertTable:
        """Return an upsert table whose unmerged parts appear in the catalog as ``<name>_parts``."""
        table_args = (
            self.qualified(f"{name}_parts"),
            self.root / name,
            columns | {"part": "string"},
        )
        return UpsertTable(SnapshotTable(*table_args, partition_by="part"), combine)

    def intake(self, job_name: str) -> RawFileTracker:
        return RawFileTracker(self.raw, self.root / "progress" / job_name)

    def progress_path(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job's offsets and state."""
        return (self.root / "progress" / job_name).path

    def _address(
        self, table_name: str, place: LayerLocation | None
    ) -> tuple[str, Location]:
        if place is None:
            return self.qualified(table_name), self.root / table_name
        return (
            f"{place.database}.{table_name}",
            Location(self.spark, place.path) / table_name,
        )
