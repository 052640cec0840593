"""Readers for an exported dataset: a directory with one ``<table>.parquet`` per table.

Every table is read with an explicit schema to avoid inferring it from the Parquet footers.
Timestamps are stored without a time zone and interpreted as UTC.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cartlake.schemas import (
    EVENT_FIELDS,
    MESSAGE_COLUMNS,
    TOPIC_FIELDS,
    TOPICS,
    Columns,
    to_ddl,
    table_name,
)
from cartlake.session import configure

TABLES: dict[str, Columns] = {
    **{
        table_name(topic): TOPIC_FIELDS[topic] | {"landed_at": "timestamp"}
        for topic in TOPICS
    },
    "topic_messages": MESSAGE_COLUMNS,
    "bronze_objects": {
        "object_key": "string",
        "written_at": "timestamp",
        "body": "string",
    },
    "template_documents": {"template_id": "bigint", "body": "string"},
    "outlet_events": {"topic": "string"} | EVENT_FIELDS | {"landed_at": "timestamp"},
}


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return (
        configure(spark)
        .read.schema(to_ddl(TABLES[table]))
        .parquet(table_path(data_dir, table))
    )


def read_events(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    """Read and union the typed bronze tables for ``topics`` (default: all), with ``landed_at``."""
    topics = topics or TOPICS
    return union_topics(
        {topic: read_table(spark, data_dir, table_name(topic)) for topic in topics}
    )


def read_outlet_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the outlet storefront's events like ``read_events``, ignoring unknown topics."""
    events_df = read_table(spark, data_dir, "outlet_events")
    return events_df.where(events_df["topic"].isin(*TOPICS))


def read_catalog_events(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """Read per-topic catalog tables like ``read_events``, filling missing columns with nulls."""

    def read_with_declared_schema(topic: str, name: str) -> DataFrame:
        spark.catalog.refreshTable(name)
        df = configure(spark).table(name)
        columns = TABLES[table_name(topic)]
        missing_columns = columns.keys() - {column.lower() for column in df.columns}
        padded_df = df.selectExpr(
            "*", *[f"NULL AS {column}" for column in missing_columns]
        )
        return padded_df.selectExpr(
            [f"CAST({column} AS {dtype})" for column, dtype in columns.items()]
        )

    return union_topics(
        {
            topic: read_with_declared_schema(topic, name)
            for topic, name in tables.items()
        }
    )


def union_topics(dfs_by_topic: dict[str, DataFrame]) -> DataFrame:
    """Union per-topic DataFrames, adding a ``topic`` column and filling missing fields with nulls.

    ``topic`` is a literal, so a downstream filter on it prunes the other tables from the plan.
    """
    aligned_dfs = []
    for topic, df in dfs_by_topic.items():
        existing_columns = set(df.columns)
        missing_columns = [
            name for name in EVENT_FIELDS if name not in existing_columns
        ]
        null_exprs = [
            f"CAST(NULL AS {EVENT_FIELDS[name]}) AS {name}" for name in missing_columns
        ]
        aligned_dfs.append(df.selectExpr("*", *null_exprs, f"'{topic}' AS topic"))
    return reduce(DataFrame.unionByName, aligned_dfs)
