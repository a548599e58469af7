"""Skew-resistant joins that use broadcasting or hot key salting."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from meander.session import get_max_rows_per_key, get_shuffle_partitions
from meander.sources.scratch import Stored, as_frame, as_stored, store

# A key outside the most frequent 100,000 holds under 0.001% of the rows and is joined unsalted.
_MAX_HOT_KEYS = 100_000
_SAMPLES_PER_HOT_KEY = 200


@dataclass(frozen=True)
class Salting:
    """Salts hot join keys, distributing each over as many tasks as its row count requires.

    ``spread`` assigns one salt to each row of the large side, and ``replicate`` copies each row of
    the other side once per salt of its key. Other keys have a single salt and aren't replicated.

    ``hot`` holds the salt count, ``_salts``, for composite keys or, if ``by_part`` is set, for
    values of any single key column. In that case a composite key uses the minimum salt count of its
    parts, since it can't be more frequent than any of them.
    """

    keys: list[str]
    hot: DataFrame | None
    by_part: bool = False

    @classmethod
    def of(cls, rows: Stored, keys: list[str]) -> "Salting":
        """Detect hot keys from a sample. Sampling affects only the salts, never the join result."""
        max_rows = get_max_rows_per_key(rows.frame.sparkSession)
        if rows.rows <= max_rows:
            return cls(keys, None)
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / max_rows)
        counts = rows.frame.select(keys).sample(fraction, seed=0).groupBy(keys).count()
        return cls(
            keys, find_hot_keys(counts, F.struct(*keys), F.col("count") / fraction)
        )

    @property
    def join_keys(self) -> list[str]:
        return self.keys if self.hot is None else [*self.keys, "_salt"]

    def spread(self, rows: DataFrame) -> DataFrame:
        """Salt each row by hashing its non-array columns, so task retries are deterministic."""
        hash_cols = [
            field.name
            for field in rows.schema
            if not isinstance(field.dataType, ArrayType)
        ]
        return self._salted(rows, F.pmod(F.xxhash64(*hash_cols), "_salts"))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        return self._salted(
            lookup, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        )

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        if self.hot is None:
            return df
        # Struct equality is null-safe for fields, so a hot null key is salted too.
        key_parts = map(F.col, self.keys) if self.by_part else [F.struct(*self.keys)]
        with_salt_counts = df.withColumn("_salts", F.lit(None))
        for key_part in key_parts:
            hot_keys = F.broadcast(self.hot.toDF("_key", "_wanted"))
            with_salt_counts = with_salt_counts.join(
                hot_keys, key_part == F.col("_key"), "left"
            ).select(
                *df.columns, F.expr("least(_salts, coalesce(_wanted, 1)) AS _salts")
            )
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))


def find_hot_keys(key_counts: DataFrame, key: Column, rows: Column) -> DataFrame | None:
    """Return (_key, _salts) for keys that exceed the per-key row limit, or None if none do."""
    spark = key_counts.sparkSession
    required_salts = F.ceil(rows / get_max_rows_per_key(spark))
    salt_count = F.least(required_salts, F.lit(4 * get_shuffle_partitions(spark)))
    top_keys = (
        key_counts.where(required_salts > 1).orderBy(rows.desc()).limit(_MAX_HOT_KEYS)
    )
    hot_keys = store(top_keys.select(key.alias("_key"), salt_count.alias("_salts")))
    return hot_keys.frame if hot_keys.rows else None


def attach(
    rows: Stored | DataFrame,
    lookup: Stored | DataFrame,
    keys: list[str],
    how: str = "inner",
    salting: Salting | None = None,
) -> DataFrame:
    """Join rows whose keys may be skewed to a lookup table that has few rows per key.

    The lookup table is broadcast if its measured size allows; otherwise hot keys are salted. Unless
    ``salting`` provides the hot keys, ``rows`` is sampled to find them, after being materialized so
    that it is computed only once. Rows must differ in at least one non-array column, so aggregate
    duplicates first. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    lookup = as_stored(lookup)
    if lookup.is_small:
        return as_frame(rows).join(lookup.for_join(), keys, how)
    if salting is None:
        rows = as_stored(rows)
        salting = Salting.of(rows, keys)
    replicated = salting.replicate(lookup.frame).hint(lookup.shuffle_hint)
    return (
        salting.spread(as_frame(rows))
        .join(replicated, salting.join_keys, how)
        .drop("_salt")
    )


def find_large_groups(table: Stored, keys: list[str], max_rows: int) -> Stored:
    """Return the keys of groups with more than ``max_rows`` rows."""
    if table.rows <= max_rows:
        return table.select(*keys).emptied()
    return store(
        table.frame.groupBy(keys).count().where(F.col("count") > max_rows).select(keys)
    )


def with_group_totals(rows: Stored, keys: list[str], **aggregates: Column) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a large group into a single task."""
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return attach(rows, rows.frame.groupBy(keys).agg(*agg_exprs), keys)
