"""Topic names, event schemas and the table schemas derived from them."""

Columns = dict[str, str]

ORDERS_TOPIC = "order-events"
PAYMENTS_TOPIC = "payment-events"
USERS_TOPIC = "user-events"
TOPICS = (ORDERS_TOPIC, PAYMENTS_TOPIC, USERS_TOPIC)

# Common envelope fields and topic-specific fields, mapped to their SQL types.
ENVELOPE_FIELDS: Columns = {
    "event_id": "string",
    "event_type": "string",
    "event_time": "string",
    "source": "string",
    "schema_version": "bigint",
    "trace_id": "string",
    "user_id": "string",
}
TOPIC_FIELDS: dict[str, Columns] = {
    ORDERS_TOPIC: {
        **ENVELOPE_FIELDS,
        "order_id": "string",
        "order_amount": "double",
        "currency": "string",
        "order_status": "string",
        "order_items_count": "bigint",
        "created_at": "string",
    },
    PAYMENTS_TOPIC: {
        **ENVELOPE_FIELDS,
        "order_id": "string",
        "payment_id": "string",
        "payment_amount": "double",
        "payment_method": "string",
        "payment_status": "string",
        "failure_reason": "string",
        "processed_at": "string",
    },
    USERS_TOPIC: {
        **ENVELOPE_FIELDS,
        "activity_type": "string",
        "device_type": "string",
        "platform": "string",
        "location_country": "string",
        "registered_at": "string",
    },
}

# Enum values that producers are expected to send.
ORDER_STATUSES = ("CREATED", "COMPLETED", "CANCELLED")
PAYMENT_STATUSES = ("INITIATED", "SUCCESS", "FAILED")
USER_EVENT_TYPES = ("USER_REGISTERED", "USER_LOGIN", "USER_ACTIVITY")

EVENT_FIELDS: Columns = (
    TOPIC_FIELDS[ORDERS_TOPIC]
    | TOPIC_FIELDS[PAYMENTS_TOPIC]
    | TOPIC_FIELDS[USERS_TOPIC]
)

SILVER_COLUMNS: Columns = {
    name: dtype
    for name, dtype in EVENT_FIELDS.items()
    if name not in ("created_at", "processed_at")
} | {"topic": "string", "date": "date", "hour": "int"}

QUARANTINE_COLUMNS: Columns = {
    "reason": "string",
    "payload": "string",
    "load_id": "string",
    "topic": "string",
}

MESSAGE_COLUMNS: Columns = {
    "message_id": "bigint",
    "topic": "string",
    "arrived_at": "timestamp",
    "payload": "string",
}


def table_name(topic: str) -> str:
    """Convert a topic name to a table name that needs no quoting in SQL."""
    return topic.replace("-", "_")


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in columns.items()
    )
