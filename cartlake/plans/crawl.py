"""Crawl the bronze layer and register one catalog table per topic."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import col, concat, desc, length, lit, row_number, translate

from cartlake.functions.strict_json import STRICT_OPTIONS
from cartlake.operators import discovery
from cartlake.operators.discovery import PARTITION_COLUMNS
from cartlake.schemas import EVENT_FIELDS, TOPIC_FIELDS, TOPICS, Columns, table_name
from cartlake.sources import catalog, dataset
from cartlake.sources.folders import Location
from cartlake.sources.lake import Lake

TABLE_PREFIX = "bronze_topic_"
# Expected catalog limits on columns per table and column name length.
MAX_CATALOG_COLUMNS = 500
MAX_COLUMN_NAME_LENGTH = 128

# Column names are never empty, so none can collide with the corrupt record column.
_JSON_OPTIONS = STRICT_OPTIONS | {"columnNameOfCorruptRecord": ""}


def bronze_table_name(lake: Lake, topic: str) -> str:
    """Return the qualified name of a topic's bronze table."""
    return lake.qualified(TABLE_PREFIX + table_name(topic))


def crawl_raw(lake: Lake) -> DataFrame:
    """Update each topic's inferred schema from new raw files and register its JSON table.

    Returns all keys observed so far, with no limit: ``table_name``, ``column_name``, ``data_type``
    and ``is_partition``. Each table has columns for the declared keys and the most common
    undeclared ones, with arrays and objects as JSON strings. Remaining keys, such as those from a
    producer that uses ids as keys, can be read from the payloads in the ``raw_lines`` table.
    """
    observed_types = lake.upserted_table(
        "bronze_keys", discovery.OBSERVED_TYPE_COLUMNS, discovery.aggregate_type_counts
    )
    for load in lake.intake("crawl"):
        observed_types.merge(discovery.extract_observed_types(load.lines), load.load_id)
        for topic in TOPICS:
            partitions = {
                (date, hour)
                for folder_topic, date, hour in load.folders
                if folder_topic == topic
            }
            catalog.add_partitions(
                lake.spark,
                bronze_table_name(lake, topic),
                PARTITION_COLUMNS,
                partitions,
            )
    inferred_columns = discovery.infer_column_types(observed_types.read())
    selected_columns = _select_most_common_columns(inferred_columns).collect()
    for topic in sorted({row["topic"] for row in selected_columns}):
        columns = _table_columns(
            topic, [row for row in selected_columns if row["topic"] == topic]
        )
        _register_raw(lake, topic, columns)
    return inferred_columns.select(
        concat(lit(TABLE_PREFIX), translate("topic", "-", "_")).alias("table_name"),
        "column_name",
        "data_type",
        "is_partition",
    )


def register_declared_raw_tables(lake: Lake) -> None:
    """Register each topic's raw files as a JSON table with its declared schema, without a scan."""
    for topic, fields in TOPIC_FIELDS.items():
        if (lake.raw.folder / f"topic={topic}").exists():
            _register_raw(lake, topic, fields)


def register_event_tables(lake: Lake, data_dir: str) -> None:
    """Register a dataset's typed event tables as the lake's bronze tables."""
    for topic in TOPICS:
        table = table_name(topic)
        location = Location(lake.spark, dataset.table_path(data_dir, table))
        catalog.register(
            bronze_table_name(lake, topic), location, dataset.TABLES[table], []
        )


def _register_raw(lake: Lake, topic: str, fields: Columns) -> None:
    name = bronze_table_name(lake, topic)
    folder = lake.raw.folder / f"topic={topic}"
    columns = fields | dict.fromkeys(PARTITION_COLUMNS, "string")
    catalog.register(name, folder, columns, PARTITION_COLUMNS, "json", _JSON_OPTIONS)
    catalog.recover_partitions(lake.spark, name, again=False)


def _select_most_common_columns(inferred_columns: DataFrame) -> DataFrame:
    name = col("column_name")
    # Filtering on the rank lets Spark keep only each task's top rows before the shuffle.
    rank_window = Window.partitionBy("topic").orderBy(
        ~name.isin(*EVENT_FIELDS), desc("lines"), name
    )
    return (
        inferred_columns.where(length(name).between(1, MAX_COLUMN_NAME_LENGTH))
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= MAX_CATALOG_COLUMNS)
    )


def _table_columns(topic: str, inferred_columns: Collection[Row]) -> Columns:
    """Build a table schema with declared fields first and the rest sorted by name.

    When names differ only by case, the first is kept.
    """
    types = {
        row.column_name: (
            "string" if row.data_type in ("array", "struct") else row.data_type
        )
        for row in inferred_columns
        if row.column_name.lower() not in PARTITION_COLUMNS
    }
    canonical_names = {}
    for name in [name for name in TOPIC_FIELDS[topic] if name in types] + sorted(types):
        canonical_names.setdefault(name.lower(), name)
    # A table needs at least one non-partition column.
    return {name: types[name] for name in canonical_names.values()} or TOPIC_FIELDS[
        topic
    ]
