"""Retention and erasure policies that exclude expired dates and erased users from silver."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, regexp_extract, when

from cartlake.operators.events import decode, serialize_event
from cartlake.operators.silver import ValidationResult
from cartlake.sources.lake import Lake
from cartlake.sources.tables import AppendTable

# Extracts the user ID from an unparseable payload. Matches single or double quotes.
_USER_ID_PATTERN = r"""["']user_id["']\s*:\s*["']([^"']+)["']"""


def get_retention_cutoff(lake: Lake) -> date | None:
    """Return the earliest date that silver retains, or None if no cutoff has been recorded."""
    return max(
        map(date.fromisoformat, (lake.silver_folder / "_cutoffs").names()), default=None
    )


def record_cutoff(lake: Lake, cutoff: date) -> None:
    (lake.silver_folder / "_cutoffs" / cutoff.isoformat()).touch()


def erased_users_table(lake: Lake) -> AppendTable:
    return lake.append_table(
        "erased_users", {"user_id": "string"}, [], place=lake.silver_place
    )


def filter_by_erasure(lake: Lake, rows: DataFrame, erased: bool) -> DataFrame:
    """Return erased users' rows if ``erased`` is true, otherwise all other rows.

    If there is no ``user_id`` column, the ID is extracted from the payload.
    """
    erased_users = erased_users_table(lake).read()
    keyed_rows = rows if "user_id" in rows.columns else _with_user_id(rows)
    return keyed_rows.join(
        erased_users, "user_id", "semi" if erased else "anti"
    ).select(rows.columns)


def apply_policies(lake: Lake, validated: ValidationResult) -> ValidationResult:
    """Move expired events to the rejected rows and drop all rows belonging to erased users."""
    accepted, rejected = validated
    if cutoff := get_retention_cutoff(lake):
        is_expired = (col("date") < cutoff).eqNullSafe(True)
        expired = accepted.where(is_expired).withColumn("reason", lit("expired"))
        if "payload" not in expired.columns:
            expired = expired.withColumn("payload", serialize_event())
        reject_columns = [name for name in lake.quarantine.columns if name != "load_id"]
        accepted = accepted.where(~is_expired)
        rejected = rejected.select(reject_columns).union(expired.select(reject_columns))
    if erased_users_table(lake).exists():
        accepted = filter_by_erasure(lake, accepted, erased=False)
        rejected = filter_by_erasure(lake, rejected, erased=False)
    return ValidationResult(accepted, rejected)


def _with_user_id(rejected: DataFrame) -> DataFrame:
    fallback_user_id = nullif(regexp_extract("payload", _USER_ID_PATTERN, 1), lit(""))
    user_id = when(col("is_object"), col("user_id")).otherwise(fallback_user_id)
    return decode(rejected, ["user_id"]).withColumn("user_id", user_id)
