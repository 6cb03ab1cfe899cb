"""Word graph construction and message passing along its edges."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
)

from wordkin.operators.pairs import pair_matrix
from wordkin.operators.tokens import word_counts
from wordkin.plans.skew import KeySalter
from wordkin.plans.tasks import iterative_job_config, overriding, task_count
from wordkin.plans.workspace import materialize

MIN_COOCCURRENCES = 3
EDGES_PER_ROW = 4_096
MIN_EDGES_PER_TASK = 100_000
MAX_EDGES_PER_TASK = 2_000_000

_ROWS_PER_CACHED_BATCH = 256

MessageFunction = Callable[[DataFrame], DataFrame]


class WordGraph:
    """An undirected graph whose edges are the `pairs` of `word_a`, `word_b` and `weight`.

    `nodes` holds each connected `word` with its `degree`, its `strength` (the sum of its edge weights), any
    extra `attributes`, and `node`, a numeric ID with the same sort order as the word. A frequent word is
    adjacent to much of the vocabulary, so every join on an edge endpoint is salted to handle skew.
    """

    def __init__(self, pairs: DataFrame, attributes: DataFrame | None = None):
        self.pairs = materialize(pairs.select("word_a", "word_b", "weight"), "pairs")
        endpoints = self.pairs.select(
            explode(array("word_a", "word_b")).alias("word"), "weight"
        )
        nodes = endpoints.groupBy("word").agg(
            count("*").alias("degree"), F.sum("weight").alias("strength")
        )
        if attributes is not None:
            nodes = nodes.join(attributes, "word")
        self.nodes = materialize(
            nodes.orderBy("word").withColumn("node", monotonically_increasing_id()),
            "nodes",
        )
        self._salting = KeySalter(self.nodes, "word", "degree")

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        window: int = 1,
        min_count: int = MIN_COOCCURRENCES,
        *,
        counted: bool = False,
    ) -> WordGraph:
        """Build a graph weighted by co-occurrences within `window` positions. `counted` adds word `occurrences`."""
        pairs = pair_matrix(
            documents, window, min_meetings=min_count
        ).withColumnRenamed("meetings", "weight")
        return cls(pairs, word_counts(documents) if counted else None)

    @cached_property
    def _totals(self) -> Row:
        return self.nodes.agg(
            F.sum("degree").alias("n_links"), F.sum("strength").alias("strength")
        ).first()

    @property
    def total_strength(self) -> int:
        return self._totals.strength or 0

    def with_ends(self, attributes: DataFrame) -> DataFrame:
        """Join per-`word` attributes to both endpoints of each weighted edge, as the structs `here` and `there`."""
        joined = self.pairs
        row_struct = struct(*attributes.columns)
        for endpoint, join_col, other_col in (
            ("here", "word_a", "word_b"),
            ("there", "word_b", "word_a"),
        ):
            lookup = attributes.select("word", row_struct.alias(endpoint))
            joined = self._salting.join(
                joined.withColumn("word", col(join_col)), lookup, spread_by=other_col
            )
        return joined.drop("word")

    def _routes(self, payload: dict[str, Column]) -> DataFrame:
        """Build each `node`'s adjacency list (`links`), split into `row`s of up to roughly `EDGES_PER_ROW` edges."""
        reverse = struct(col("there").alias("here"), col("here").alias("there"))
        pairs = self.with_ends(self.nodes).filter(col("word_a") != col("word_b"))
        edges = pairs.select(
            "weight", inline(array(struct("here", "there"), reverse))
        ).select(
            "here.node",
            col("there.node").alias("receiver"),
            pmod(F.hash("there.node"), ceil(col("here.degree") / EDGES_PER_ROW)).alias(
                "row"
            ),
            *(value.alias(name) for name, value in payload.items()),
        )
        self_loops = self.nodes.select(
            "node", col("node").alias("receiver"), lit(0).alias("row")
        )
        edge = struct(
            col("receiver").alias("node"),
            (col("node") == col("receiver")).alias("own"),
            *payload,
        )
        routes = edges.unionByName(self_loops, allowMissingColumns=True).groupBy(
            "node", "row"
        )
        return materialize(
            routes.agg(collect_list(edge).alias("links")), "routes", wide_rows=True
        )

    @contextmanager
    def messenger(self, **payload: Column) -> Iterator[MessageFunction]:
        """Yield `send`, which propagates a state table with one row per `node` along the edges in both directions.

        In its result, `node` is the destination and `sender` is the source. The `payload` columns are
        computed from an edge's `weight`, its source `here` and its destination `there`. Every node also
        receives its own row, flagged `own` and with a null payload, so an iteration reads its state once and
        several iterations fit in one query plan.

        The edges are partitioned once and only the state is shuffled. Their cache is backed by a materialized
        table, so recovering from a lost executor only requires rereading it.
        """
        salter = KeySalter(self.nodes, "node", "degree")
        routes = salter.scatter(self._routes(payload), spread_by="row")
        spark = routes.sparkSession
        n_edges = self._totals.n_links or 0
        n_partitions = min(
            task_count(spark, n_edges, MAX_EDGES_PER_TASK),
            n_edges // MIN_EDGES_PER_TASK + 2,
        )
        with overriding(
            spark,
            {"spark.sql.inMemoryColumnarStorage.batchSize": _ROWS_PER_CACHED_BATCH},
        ):
            routes = routes.repartition(n_partitions, *salter.keys).persist()

        def send(state: DataFrame) -> DataFrame:
            messages = routes.join(
                salter.replicate(state).hint("shuffle_hash"), salter.keys
            )
            state_columns = [name for name in state.columns if name != "node"]
            return messages.selectExpr(
                "node AS sender", "inline_outer(links)", *state_columns
            )

        try:
            with iterative_job_config(spark, n_partitions):
                yield send
        finally:
            routes.unpersist()
