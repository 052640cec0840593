"""A small edge-case dataset with ties, boundary values, nulls, duplicates and malformed payloads.

All of the data is synthetic, including the corrupted payloads.
"""

import json
from datetime import datetime, timedelta
from itertools import batched
from random import Random

from cartlake.schemas import (
    ORDER_STATUSES,
    ORDERS_TOPIC,
    PAYMENT_STATUSES,
    PAYMENTS_TOPIC,
    TOPICS,
    USERS_TOPIC,
    table_name,
)
from tests.rows import order, to_payload, make_payment_event, make_user_event

# Most of these fall just before a midnight that is a load boundary for one of the jobs.
_BASE_TIMESTAMPS = [
    datetime(2025, 12, 23, 9),
    datetime(2025, 12, 28, 23, 30),
    datetime(2025, 12, 29, 23, 30),
    datetime(2025, 12, 31, 23, 30),
    datetime(2026, 1, 4, 23, 30),
    datetime(2026, 1, 10, 23, 30),
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "10:00:00",
    "2026-01-04",
    "2026-01-04T23:30:00",
    "2026-01-04 23:30:00.5",
    " 2026-01-04T23:30:00Z ",
    "2026-01-04T23:30:00Z\n",
    "2026-02-30T10:00:00Z",
    "2026-01-04T24:00:00Z",
    "2026-01-04T23:59:60Z",
    "2026-01-04T23:30:00+18:01",
    "1767569400000",
    "1969-12-31T23:59:59.999999999Z",
    "1582-10-10T00:00:00Z",
    "0001-01-03T00:00:00Z",
    "9999-12-30T00:00:00Z",
]
_EDGE_CASE_STRINGS = [None, "", " ", "upi", "é", "\uff5e", "\U0001f6d2", 'a "b"\n{c}\\']
_AMOUNTS = [None, 0.0, -0.0, -5.5, 1.005, 2.675, 100.0, 100.0, 100.0, 250.25, 1e12]
_EDGE_CASE_FIELDS = [
    {
        "schema_version": 2,
        "coupon_code": "SAVE",
        "discount_amount": 5,
        "skus": ["a", "b"],
    },
    {
        "schema_version": 2,
        "gateway": {"name": "east", "latency_ms": 8},
        "saved_method": True,
    },
    {"schema_version": 2, "app_version": "3.1", "discount_amount": 2.5, "skus": []},
    {
        "coupon_code": 7,
        "discount_amount": "5",
        "saved_method": "true",
        "gateway": {"name": 1},
    },
    {"schema_version": "1"},
    {"schema_version": 1.0},
    {"schema_version": 2**63},
    {"schema_version": None, "unused": None},
    {"order_amount": "12.5", "payment_amount": "NaN"},
    {"order_amount": "", "payment_amount": [1]},
    {"order_items_count": {"count": 1}},
    {"order_items_count": True},
    {"user_id": 42, "order_id": False},
    {"user_id": {"id": [1, "a"]}},
    {"event_time": 1767569400000},
    {"Event_Time": "2026-01-04T23:30:00Z", "a.b": 1, "date": 5},
    {
        "": 1,
        "a`b, ${c}": {"": [], "x y": None, "OBJECT<": [1, "a"]},
        "_corrupt_record": 1,
    },
    {"nested": {"event_time": "2020-01-01T00:00:00Z"}},
]
_CORRUPTIONS = [
    lambda text: None,
    lambda text: "",
    lambda text: "  ",
    lambda text: "{}",
    lambda text: "null",
    lambda text: "17",
    lambda text: text[:-1],
    lambda text: text[:40],
    lambda text: text + "}",
    lambda text: text + " tail",
    lambda text: text + text,
    lambda text: f"{text},{text}",
    lambda text: f"[{text}]",
    lambda text: f" \t{text} ",
    lambda text: "\ufeff" + text,
    lambda text: text.replace('"', "'"),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    messages = _generate_messages(rng)
    return {
        **{table_name(topic): _generate_events(rng, topic, 400) for topic in TOPICS},
        "topic_messages": messages,
        "bronze_objects": _generate_bronze_objects(rng, messages),
        "template_documents": _generate_templates(rng),
    }


def _generate_events(rng: Random, topic: str, count: int) -> list[dict]:
    events = [_generate_event(rng, topic) for _ in range(count)]
    return events + rng.sample(events, count // 10)


def _generate_event(rng: Random, topic: str) -> dict:
    def pick(*valid_values: str) -> str | None:
        return rng.choice(_EDGE_CASE_STRINGS if rng.random() < 0.12 else valid_values)

    def pick_id(prefix: str, cardinality: int) -> str | None:
        return pick(
            f"{prefix}-{0 if rng.random() < 0.33 else rng.randrange(cardinality)}"
        )

    ts = rng.choice(_BASE_TIMESTAMPS) + timedelta(
        minutes=rng.choice([0, 0, 1, 5, 30, 60]), microseconds=rng.choice([0, 0, 0, 1])
    )
    delay = timedelta(hours=rng.choice([0, 0, 0, 1, 2, -2, 2.001, 130]))
    event_time = _generate_timestamp_string(rng, ts)
    user_id = pick_id("USR", 40)
    amount = rng.choice(_AMOUNTS)
    common_fields = {
        "event_id": pick_id("evt", 700),
        "source": pick("shop"),
        "landed_at": ts + delay,
    }
    if topic == ORDERS_TOPIC:
        event = order(
            pick_id("ORD", 150), pick(*ORDER_STATUSES), event_time, order_amount=amount
        )
        event |= {
            "currency": pick("INR", "USD"),
            "order_items_count": rng.choice([None, -1, 3]),
        }
    elif topic == PAYMENTS_TOPIC:
        event = make_payment_event(
            pick_id("ORD", 150),
            pick(*PAYMENT_STATUSES),
            event_time,
            payment_amount=amount,
        )
        event |= {
            "payment_id": pick_id("PAY", 150),
            "payment_method": pick("UPI", "WALLET"),
        }
        event |= {"failure_reason": pick("CARD_DECLINED", "TIMEOUT")}
    else:
        event = make_user_event(
            user_id, rng.choice(["REGISTERED", "LOGIN", "ACTIVITY"]), event_time
        )
        event |= {
            "device_type": pick("WEB", "MOBILE"),
            "platform": pick("IOS", "ANDROID", "WEB"),
        }
        event |= {"location_country": pick("IN", "NA")}
    return (
        event
        | common_fields
        | {"user_id": user_id, "event_type": pick(event["event_type"])}
    )


def _generate_timestamp_string(rng: Random, ts: datetime) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(_EDGE_CASE_TIMESTAMPS)
    return rng.choice(
        [
            ts.isoformat() + "Z",
            ts.isoformat(timespec="microseconds") + "999Z",
            (ts + timedelta(hours=5, minutes=30)).isoformat() + "+05:30",
            (ts - timedelta(hours=18)).isoformat() + "-18:00",
        ]
    )


def _generate_messages(rng: Random) -> list[dict]:
    messages = [(_generate_event(rng, USERS_TOPIC) | {"topic": "audit-events"}, "{}")]
    for topic in TOPICS:
        edge_cases = [
            _generate_event(rng, topic) | fields for fields in _EDGE_CASE_FIELDS * 2
        ]
        for event in _generate_events(rng, topic, 80) + edge_cases:
            messages.append((event, to_payload(event, ensure_ascii=rng.random() < 0.5)))
        for corrupt in _CORRUPTIONS:
            event = _generate_event(rng, topic)
            messages.append((event, corrupt(to_payload(event))))
    rng.shuffle(messages)
    return [
        dict(
            message_id=i,
            topic=event["topic"],
            arrived_at=event["landed_at"],
            payload=payload,
        )
        for i, (event, payload) in enumerate(messages)
    ]


def _generate_bronze_objects(rng: Random, messages: list[dict]) -> list[dict]:
    """Put batches of five payloads in random partitions, dropping or duplicating some batches."""
    objects = []
    for topic in TOPICS:
        payloads = [
            message["payload"] or ""
            for message in messages
            if message["topic"] == topic
        ]
        for body in [*map("\n".join, batched(payloads, 5)), "", "\n", "stray\rline"]:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
                ts = rng.choice(_BASE_TIMESTAMPS)
                partition = rng.choice(
                    [f"date={ts:%F}/hour={ts:%H}", "date=unknown/hour=unknown"]
                )
                key = f"topic={topic}/{partition}/{topic}_{len(objects)}.json"
                objects.append(
                    {"object_key": key, "written_at": ts + timedelta(1), "body": body}
                )
    return objects


def _generate_templates(rng: Random) -> list[dict]:
    def make_event(topic: str, **fields) -> dict:
        return json.loads(to_payload(_generate_event(rng, topic) | fields))

    duplicate = make_event(USERS_TOPIC, registered_at=None)
    template = {
        ORDERS_TOPIC: [
            make_event(ORDERS_TOPIC, created_at="long ago"),
            7,
            None,
            [make_event(ORDERS_TOPIC)],
            {},
            "{}",
        ],
        PAYMENTS_TOPIC: [
            make_event(PAYMENTS_TOPIC, processed_at="", **fields)
            for fields in _EDGE_CASE_FIELDS
        ],
        USERS_TOPIC: [duplicate, duplicate],
        "é/x": [make_event(USERS_TOPIC)],
        "": [{"event_id": 1}],
        "no-events": [],
        "not-an-array": make_event(USERS_TOPIC),
        "an-array-in-a-string": "[{}]",
    }
    body = json.dumps(template, indent=2)
    bodies = [
        body,
        body[:-20],
        body + "]",
        f"[{body}]",
        "{}",
        "",
        json.dumps({ORDERS_TOPIC: [duplicate]}),
    ]
    return [{"template_id": i, "body": text} for i, text in enumerate(bodies)]
