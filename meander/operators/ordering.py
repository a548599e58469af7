"""Rankings and running totals that scale to groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meander.operators.skew import attach
from meander.session import get_max_rows_per_key
from meander.sources.scratch import Stored, store

Order = Sequence[Column | str]


def with_running_totals(
    df: DataFrame,
    keys: list[str],
    order_by: Order,
    values: Mapping[str, Column],
    hot_keys: Stored | None = None,
) -> DataFrame:
    """Add an inclusive running sum ``running_<name>`` and a ``total_<name>`` for each value.

    Sums are computed per group, and ``order_by`` must be unique within a group. ``hot_keys`` lists
    the groups that are too large for one task. If omitted, every group is treated as possibly hot.
    """
    if hot_keys is None:
        return _range_partitioned_totals(df, keys, order_by, values)
    if not hot_keys.rows:
        return df.withColumns(_window_totals(keys, order_by, values))
    stored = store(df)
    regular_totals = attach(stored, hot_keys, keys, "anti").withColumns(
        _window_totals(keys, order_by, values)
    )
    hot_totals = _range_partitioned_totals(
        attach(stored, hot_keys, keys, "semi"), keys, order_by, values
    )
    return regular_totals.unionByName(hot_totals)


def with_row_numbers(df: DataFrame, order_by: Order, at_most: int) -> DataFrame:
    """Add a zero-based global row number, ``position``, and the ``total`` row count.

    ``at_most`` is a known upper bound on the row count.
    """
    count_values = {"rows": F.lit(1)}
    if at_most <= get_max_rows_per_key(df.sparkSession):
        numbered = df.withColumns(_window_totals([], order_by, count_values))
    else:
        numbered = _range_partitioned_totals(df, [], order_by, count_values)
    return numbered.selectExpr(
        *df.columns, "running_rows - 1 AS position", "total_rows AS total"
    )


def supports_group_limit_pushdown(df: DataFrame, limit: int) -> bool:
    """Return whether Spark applies a window group limit of this size before the shuffle."""
    return limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def top_per_group(
    df: DataFrame, keys: list[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a one-based ``rank_no``."""
    if supports_group_limit_pushdown(df, limit):
        ranked = df.withColumn(
            "running_rows", F.row_number().over(_ordered_window(keys, order_by))
        )
    else:
        ranked = _range_partitioned_totals(df, keys, order_by, {"rows": F.lit(1)})
    top_rows = ranked.where(F.col("running_rows") <= limit)
    return top_rows.selectExpr(*df.columns, "int(running_rows) AS rank_no")


def _ordered_window(keys: list[str], order_by: Order) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order_by)


def _window_up_to(frame_end: int, keys: list[str], order_by: Order) -> WindowSpec:
    return _ordered_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, frame_end
    )


def _window_totals(
    keys: list[str], order_by: Order, values: Mapping[str, Column]
) -> dict[str, Column]:
    frame_ends = {"running": Window.currentRow, "total": Window.unboundedFollowing}
    return {
        f"{prefix}_{name}": F.sum(value).over(_window_up_to(frame_end, keys, order_by))
        for prefix, frame_end in frame_ends.items()
        for name, value in values.items()
    }


def _range_partitioned_totals(
    df: DataFrame, keys: list[str], order_by: Order, values: Mapping[str, Column]
) -> DataFrame:
    """Compute running totals over evenly sized range partitions, so a hot group spans many tasks.

    Each partition is summed independently, then offset by its group's sums from earlier partitions.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    stored_df = store(partitioned).frame
    slice_keys = [*keys, "_slice"]
    preceding_window = _window_up_to(-1, keys, ["_slice"])
    group_window = _window_up_to(Window.unboundedFollowing, keys, ["_slice"])
    slice_window = _window_up_to(Window.currentRow, slice_keys, order_by)

    slice_aggs, output_cols = [], []
    for name, value in values.items():
        offset = F.coalesce(F.sum(F.sum(value)).over(preceding_window), F.lit(0))
        total = F.sum(F.sum(value)).over(group_window)
        slice_aggs += [offset.alias(f"_start_{name}"), total.alias(f"total_{name}")]
        running_total = F.col(f"_start_{name}") + F.sum(value).over(slice_window)
        output_cols += [running_total.alias(f"running_{name}"), f"total_{name}"]
    return stored_df.join(
        stored_df.groupBy(slice_keys).agg(*slice_aggs), slice_keys
    ).select(*df.columns, *output_cols)
