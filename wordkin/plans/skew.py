"""Skew-resistant joins and running aggregates that distribute hot keys across multiple tasks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from wordkin.plans.bounded import create_local_relation
from wordkin.plans.workspace import materialize

ROWS_PER_SALT = 200_000
MAX_HOT_KEYS = 50_000

Aggregate = Callable[[Column], Column]


class KeySalter:
    """Salts the hot keys of a many-to-one join, with a salt count proportional to each key's row count.

    Only the `MAX_HOT_KEYS` most frequent keys are salted, which bounds the broadcast size. Any key
    beyond that limit has less than 1 / `MAX_HOT_KEYS` of the rows and is joined unsalted.
    """

    def __init__(
        self, key_counts: DataFrame, key: str, count_col: str, row_cost: int = 1
    ):
        """Find hot keys in `key_counts`, which has one row per `key` with its large-side row count in `count_col`.

        `row_cost` is the cost of a joined row relative to a typical row, for joins that produce wide rows.
        """
        rows_per_salt = max(ROWS_PER_SALT // row_cost, 1)
        hot_keys = (
            key_counts.filter(col(count_col) > rows_per_salt)
            .orderBy(desc(count_col))
            .limit(MAX_HOT_KEYS)
        )
        salt_counts = hot_keys.select(
            key, ceil(col(count_col) / rows_per_salt).alias("_salts")
        )
        rows = salt_counts.collect()
        self._hot = (
            create_local_relation(key_counts.sparkSession, rows, salt_counts.schema)
            if rows
            else None
        )
        self._key = key
        self.keys = [key, "_salt"] if rows else [key]

    def _salted(self, df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        if self._hot is None:
            return df
        joined = df.join(broadcast(self._hot), self._key, "left")
        return joined.withColumn("_salt", salt_fn(coalesce("_salts", lit(1)))).drop(
            "_salts"
        )

    def scatter(self, df: DataFrame, spread_by: Column | str) -> DataFrame:
        """Salt the large side of the join by hashing `spread_by` modulo the key's salt count."""
        return self._salted(df, lambda n_salts: pmod(xxhash64(spread_by), n_salts))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate the lookup side (one row per key) once for each of the key's salts."""
        return self._salted(
            lookup, lambda n_salts: explode(sequence(lit(0), n_salts - 1))
        )

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        spread_by: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        return (
            self.scatter(df, spread_by)
            .join(self.replicate(lookup), self.keys, how)
            .drop("_salt")
        )


def _aggregate_preceding(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    aggregate: Aggregate,
    values: Sequence[Column],
) -> DataFrame:
    """Aggregate each value over the preceding rows of its group, as two arrays of partial aggregates.

    `_within` covers the current partition and `_carried` covers the preceding ones. Rows are evenly
    range-partitioned and materialized so that a retried task sees the same boundaries. Each row-level
    window then spans a single partition, and only per-partition totals are exchanged.
    """
    partitioned = df.repartitionByRange(*by, *order).withColumn(
        "_slice", spark_partition_id()
    )
    materialized = materialize(partitioned, "slices")
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_partitions = (
        Window.partitionBy(*by).orderBy("_slice").rowsBetween(*frame_bounds)
    )
    preceding_rows = (
        Window.partitionBy(*by, "_slice").orderBy(*order).rowsBetween(*frame_bounds)
    )
    join_key = struct(*by, "_slice")
    carry_aggs = array(
        *(
            aggregate(col("_totals")[i]).over(preceding_partitions)
            for i in range(len(values))
        )
    )
    # Only a partition's first group can start in an earlier partition, so this has at most one row per partition.
    carry_df = (
        materialized.groupBy(*by, "_slice")
        .agg(array(*map(aggregate, values)).alias("_totals"))
        .select(join_key.alias("_part"), carry_aggs.alias("_carried"))
        .filter(exists("_carried", isnotnull))
    )
    local_aggs = array(*(aggregate(value).over(preceding_rows) for value in values))
    return materialized.withColumns({"_within": local_aggs, "_part": join_key}).join(
        broadcast(carry_df), "_part", "left"
    )


def with_preceding_sums(
    df: DataFrame,
    values: Mapping[str, Column],
    by: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add a column for each entry in `values` with its running sum per group, excluding the current row."""
    zero = lit(0)
    sums = (
        (coalesce(col("_carried")[i], zero) + coalesce(col("_within")[i], zero)).alias(
            name
        )
        for i, name in enumerate(values)
    )
    return _aggregate_preceding(df, by, order, F.sum, list(values.values())).select(
        *df.columns, *sums
    )


def with_preceding_sum(
    df: DataFrame,
    name: str,
    value: Column,
    by: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add column `name` with the running sum of `value` per group, excluding the current row."""
    return with_preceding_sums(df, {name: value}, by, order)


def with_lag(
    df: DataFrame, name: str, value: str, by: Sequence[str], order: str
) -> DataFrame:
    """Add column `name` with the previous row's `value`, or null for the first row of a group."""
    aggregated = _aggregate_preceding(df, by, [order], F.max, [struct(order, value)])
    return aggregated.select(
        *df.columns, coalesce(col("_within")[0], col("_carried")[0])[value].alias(name)
    )
