"""A weighted graph backed by two materialised tables, with skew-aware joins against them."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meander.operators.edges import ENTRY_COLUMNS, degrees
from meander.operators.skew import Salting, attach, find_hot_keys
from meander.session import get_max_rows_per_key, estimate_task_count
from meander.sources.scratch import Stored, store

_CHUNK_PAIRS = 512


class Graph:
    """Unique pairs (src, dst, weight) and the degrees of their nodes.

    Neighbours are stored as rows rather than arrays, so a high-degree node can't overload a task.
    """

    def __init__(self, pairs: DataFrame) -> None:
        self.spark = pairs.sparkSession
        self.pairs = store(pairs.select(ENTRY_COLUMNS))
        self._is_hub = F.col("out_degree") > get_max_rows_per_key(self.spark)

    @cached_property
    def nodes(self) -> Stored:
        """The node table: (node_id, out_degree, in_degree, out_weight)."""
        metrics = {
            "hubs": F.count_if(self._is_hub),
            "most_pairs": F.max(_total_degree()),
        }
        return store(
            degrees(self.pairs.frame), most_neighbors=F.max("out_degree"), **metrics
        )

    @cached_property
    def hubs(self) -> Stored:
        """The ``src`` nodes whose out-degree exceeds the per-key row limit."""
        hubs = self.nodes.where(self._is_hub).renamed(src="node_id")
        return store(hubs.frame) if self.nodes.metrics["hubs"] else hubs.emptied()

    @cached_property
    def _hot_nodes(self) -> DataFrame | None:
        if (self.nodes.metrics["most_pairs"] or 0) <= get_max_rows_per_key(self.spark):
            return None
        return find_hot_keys(self.nodes.frame, F.col("node_id"), _total_degree())

    def salting(self, node_cols: list[str]) -> Salting:
        """Return the salting for ``node_cols``, with salt counts based on node degree."""
        return Salting(node_cols, self._hot_nodes, by_part=True)

    def attach(
        self, rows: DataFrame, table: Stored, node_cols: list[str], how: str = "inner"
    ) -> DataFrame:
        """Join on ``node_cols``, salting by node degree to avoid sampling ``rows`` for hot keys.

        This suits pairs joined on one endpoint and two-hop paths joined on both, since the number
        of two-hop paths between two nodes is bounded by the degree of either.
        """
        salting = None if table.is_small else self.salting(node_cols)
        return attach(rows, table, node_cols, how, salting)

    def with_node(self, rows: DataFrame, node_col: str, **exprs: Column) -> DataFrame:
        """Add expressions evaluated on the ``nodes`` table, joined on ``node_col``."""
        aliased = [expr.alias(name) for name, expr in exprs.items()]
        return self.attach(
            rows,
            self.nodes.select(F.col("node_id").alias(node_col), *aliased),
            [node_col],
        )

    def with_weight(
        self, rows: DataFrame, src_col: str, dst_col: str, weight_col: str
    ) -> DataFrame:
        """Add the weight of the pair (``src_col``, ``dst_col``), or null if it doesn't exist."""
        return self.attach(
            rows,
            self.pairs_as(src_col, dst_col, weight_col),
            [src_col, dst_col],
            "left",
        )

    def pairs_as(self, src_col: str, dst_col: str, weight_col: str) -> Stored:
        """Return the pairs with their columns renamed."""
        return self.pairs.renamed(
            **{src_col: "src", dst_col: "dst", weight_col: "weight"}
        )

    def probabilities(self) -> DataFrame:
        """Return (src, dst, probability), normalising each weight by its source's out-weight."""
        pairs = self.with_node(self.pairs.frame, "src", out_weight=F.col("out_weight"))
        probability = F.col("weight") / F.col("out_weight")
        return pairs.select("src", "dst", probability.alias("probability"))

    def follow(
        self, rows: DataFrame, node_col: str, neighbor_col: str, weight_col: str
    ) -> DataFrame:
        """Join each row to the out-neighbours of ``node_col``, adding the neighbour and weight.

        Both sides of this join can be skewed. A hub's pairs are hashed into chunks that are joined
        separately, and ``attach`` salts any chunks that are still hot keys.
        """
        out_edges = self.pairs_as(node_col, neighbor_col, weight_col)
        if out_edges.is_small:
            # Estimate the output row count, assuming every pair is traversed once.
            n_partitions = estimate_task_count(
                self.spark, self.pairs.rows**2 // max(self.nodes.rows, 1)
            )
            return attach(
                rows.repartition(n_partitions, *rows.columns), out_edges, [node_col]
            )
        n_chunks = F.ceil(
            F.col("out_degree") / min(_CHUNK_PAIRS, get_max_rows_per_key(self.spark))
        )
        chunked_edges = self.with_node(
            out_edges.frame, node_col, _chunks=n_chunks
        ).select(
            node_col,
            neighbor_col,
            weight_col,
            F.pmod(F.xxhash64(neighbor_col), "_chunks").alias("_chunk"),
        )
        chunk_ids = F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1))
        replicated = (
            self.with_node(rows, node_col, _chunks=n_chunks)
            .where(F.col("_chunks") > 0)
            .select(*rows.columns, chunk_ids.alias("_chunk"))
        )
        return attach(store(replicated), chunked_edges, [node_col, "_chunk"]).drop(
            "_chunk"
        )


def _total_degree() -> Column:
    return F.col("out_degree") + F.col("in_degree")
