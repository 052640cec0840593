"""Register directories as catalog tables so SQL users and dashboards can query them by name.

All tables are external: altering or dropping one never modifies its data files.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from cartlake.schemas import Columns, to_ddl
from cartlake.sources.folders import Location


def create_database(name: str, folder: Location) -> None:
    """Create the named database at ``folder`` if it does not already exist."""
    folder.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_sql_literal(folder.uri)}"
    )


def register(
    name: str,
    folder: Location,
    columns: Columns,
    partition_by: Sequence[str],
    file_format: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Create the external table ``database.table``, or update its schema if it already exists."""
    spark = folder.spark
    if _is_registered(name, folder):
        existing_types = {
            field.name.lower(): field.dataType for field in spark.table(name).schema
        }
        target_schema = StructType.fromDDL(to_ddl(columns))
        new_columns = {
            column: dtype
            for column, dtype in columns.items()
            if column.lower() not in existing_types
        }
        types_match = all(
            existing_types.get(field.name.lower(), field.dataType) == field.dataType
            for field in target_schema
        )
        # CREATE TABLE accepts arbitrary column names, but ALTER TABLE ADD COLUMNS does not.
        if types_match and all(column.isidentifier() for column in new_columns):
            if new_columns:
                spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({to_ddl(new_columns)})")
            return
        unregister(name, folder)
    clauses = [f"({to_ddl(columns)}) USING {file_format}"]
    if options:
        options_sql = ", ".join(
            f"{_sql_literal(key)} {_sql_literal(value)}"
            for key, value in options.items()
        )
        clauses.append(f"OPTIONS ({options_sql})")
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(partition_by)})")
    _create(name, folder, " ".join(clauses))


def crawl_parquet(name: str, folder: Location) -> None:
    """Register a Parquet directory using schema inference and partition discovery."""
    if not _is_registered(name, folder):
        _create(name, folder, "USING parquet")
    folder.spark.catalog.recoverPartitions(name)


def recover_partitions(spark: SparkSession, name: str, again: bool = True) -> None:
    """Sync partition metadata with storage. If ``again`` is false, skip tables already recovered."""
    already_recovered = get_property(spark, name, "partitions_found")
    if not already_recovered:
        spark.catalog.recoverPartitions(name)
        set_property(spark, name, "partitions_found", "true")
    elif again:
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")


def add_partitions(
    spark: SparkSession,
    name: str,
    columns: Sequence[str],
    partitions: Collection[Sequence],
) -> None:
    """Register partitions, given as string values, if the table exists in the catalog."""

    def format_partition(values: Sequence[str | None]) -> str:
        literals = (
            "null" if value is None else _sql_literal(value) for value in values
        )
        return f"PARTITION ({', '.join(map('{} = {}'.format, columns, literals))})"

    if partitions and spark.catalog.tableExists(name):
        spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(map(format_partition, partitions))}"
        )


def unregister(name: str, folder: Location) -> None:
    """Drop the table from the catalog if it is registered, leaving its data files in place."""
    if _is_registered(name, folder):
        folder.spark.sql(f"DROP TABLE {name}")


def repoint_partitions(
    spark: SparkSession, name: str, before: dict[str, str], after: dict[str, str]
) -> None:
    """Drop, add or relocate partitions by diffing maps of spec (``date='2026-01-05'``) to path."""
    drop_clauses = [f"PARTITION ({spec})" for spec in before if spec not in after]
    changed_paths = {
        spec: _sql_literal(path)
        for spec, path in after.items()
        if before.get(spec) != path
    }
    if drop_clauses:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(drop_clauses)}")
    if changed_paths:
        add_clauses = " ".join(
            f"PARTITION ({spec}) LOCATION {path}"
            for spec, path in changed_paths.items()
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {add_clauses}")
    for spec in changed_paths.keys() & before.keys():
        spark.sql(
            f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION {changed_paths[spec]}"
        )


def get_property(spark: SparkSession, name: str, key: str) -> str | None:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(key)


def set_property(spark: SparkSession, name: str, key: str, value: str) -> None:
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ({_sql_literal(key)} = {_sql_literal(value)})"
    )


def _is_registered(name: str, folder: Location) -> bool:
    """Return whether the table exists. Raise if it does but is not an external table at ``folder``."""
    spark = folder.spark
    if not spark.catalog.tableExists(name):
        return False
    metadata = {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    }
    if (
        metadata["Type"] != "EXTERNAL"
        or Location(spark, metadata["Location"]).uri != folder.uri
    ):
        raise ValueError(f"{name} already names something other than {folder.path}")
    return True


def _create(name: str, folder: Location, definition: str) -> None:
    spark = folder.spark
    folder.make_folder()
    spark.sql(f"CREATE TABLE {name} {definition} LOCATION {_sql_literal(folder.uri)}")


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
