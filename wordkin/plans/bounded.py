"""Move small tables between the driver and executors, always within an explicit size limit."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 500_000


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows, or return `None` if there are more than `max_rows` so the caller can use a fallback."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if its row count is small. Otherwise its joins shuffle."""
    return broadcast(stored) if stored.count() <= MAX_BROADCAST_ROWS else stored


def iter_pages(df: DataFrame, size: int) -> Iterator[list[Row]]:
    """Iterate over a settings table of any length in pages of up to `size` rows."""
    rows = df.toLocalIterator()
    while page := list(islice(rows, size)):
        yield page


def create_local_relation(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a local relation from `rows`. The optimizer knows its size, and scanning it needs no Spark job."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
