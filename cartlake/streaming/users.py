"""Streaming jobs that maintain each user's sessions and latest state.

Events can arrive arbitrarily late, so user state can never be evicted. The target tables therefore
serve as the state, which avoids keeping a second copy in executor memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartlake.operators.sessions import (
    build_partial_sessions,
    merge_sessions_across_midnight,
    merge_sessions_within_dates,
)
from cartlake.operators.users import (
    USER_STATE_COLUMNS,
    USER_ATTRIBUTES,
    combine_user_states,
    get_latest_user_states,
)
from cartlake.sources.lake import Lake
from cartlake.sources.upserted import UpsertTable
from cartlake.streaming.runner import MERGE_INTERVAL, start

_ACTIVITY_COLUMNS = ("topic", "user_id", "event_type", "event_time")
_SESSION_COLUMNS = {
    "user_id": "string",
    "session_start": "timestamp",
    "session_end": "timestamp",
    "events": "bigint",
    "logins": "bigint",
    "date": "date",
}


def daily_sessions_table(lake: Lake) -> UpsertTable:
    """Return the table of sessions, split at midnight so a batch only touches its own dates."""
    return lake.upserted_table(
        "user_daily_sessions", _SESSION_COLUMNS, merge_sessions_within_dates
    )


def user_state_table(lake: Lake) -> UpsertTable:
    return lake.upserted_table("user_state", USER_STATE_COLUMNS, combine_user_states)


def read_sessions(lake: Lake) -> DataFrame:
    """Return one row per session written by ``maintain_sessions``, including open sessions."""
    return merge_sessions_across_midnight(daily_sessions_table(lake).read())


def maintain_sessions(
    events: DataFrame, lake: Lake, interval: str | None = MERGE_INTERVAL
) -> StreamingQuery:
    """Incrementally update user sessions. A late event can extend a session or merge two."""
    table = daily_sessions_table(lake)

    def upsert(batch_df: DataFrame, load_id: str) -> None:
        table.merge(build_partial_sessions(batch_df), load_id)

    return start(
        events.select(*_ACTIVITY_COLUMNS),
        lake,
        "sessions",
        upsert,
        interval,
        cache=False,
    )


def maintain_latest_state(
    events: DataFrame, lake: Lake, interval: str | None = MERGE_INTERVAL
) -> StreamingQuery:
    """Upsert each user's last-seen time and latest login, device, platform and country."""
    table = user_state_table(lake)

    def upsert(batch_df: DataFrame, load_id: str) -> None:
        table.merge(get_latest_user_states(batch_df), load_id)

    projected_df = events.select(*_ACTIVITY_COLUMNS, *USER_ATTRIBUTES)
    return start(projected_df, lake, "user_state", upsert, interval, cache=False)
