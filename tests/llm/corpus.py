"""Synthetic test documents and the edge-case rows that every operator must handle."""

import random
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "pe", "du", "ñé", "sho")
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "start",
    "node",
    "digest",
    "document",
    "key_id",
    "key",
    "label",
    "ids",
    "a.b",
)

Row = tuple[int | None, str | None]


def generate_text(
    seed: int | str, num_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Return ``text`` with the words at the given positions replaced."""
    words = text.split(" ")
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(words)
    )


EDGE_CASE_ROWS: list[Row] = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t"),
    (9004, "?! ..."),
    (9005, "İstanbul ΣΊΣΥΦΟΣ J\u030c café 漢字 🙂 we'll <|endoftext|> \x00 12"),
    (9006, generate_text("long", 30_000)),
    (9007, "a" * 3000),
    (9008, generate_text("twice", 120)),
    (9008, generate_text("twice", 120)),
    (9009, generate_text("one id", 40)),
    (9009, generate_text("two texts", 40)),
    (None, generate_text("no id", 40)),
    (None, None),
    (-5, generate_text("negative", 3)),
]


def documents(spark: SparkSession, rows: Iterable[Row], **columns: list) -> DataFrame:
    """Build a multi-partition DataFrame with extra string ``columns`` and conflicting columns."""
    rows = list(rows)
    arrays = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    } | {name: pa.array(values, pa.string()) for name, values in columns.items()}
    df = spark.createDataFrame(pa.table(arrays)).repartition(3)
    return df.select(
        "*", *(lit("clash").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def split_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_components(
    ids: list, is_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Find connected components by brute force. Return (ID, min component ID, degree) per row."""
    neighbours, result = defaultdict(set), []
    for left, right in combinations(range(len(ids)), 2):
        if is_linked(left, right):
            neighbours[left].add(right)
            neighbours[right].add(left)
    for index, row_id in enumerate(ids):
        visited = {index}
        while (
            frontier := set().union(*(neighbours[node] for node in visited)) - visited
        ):
            visited |= frontier
        min_id = min(
            (ids[node] for node in visited if ids[node] is not None), default=None
        )
        result.append((row_id, min_id, len(neighbours[index])))
    return result
