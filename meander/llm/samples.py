"""Training samples of bounded size."""

from pyspark.sql import Column, DataFrame

from meander.sources.scratch import store


def bottom_k_sample(df: DataFrame, sample_key: Column, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest ``sample_key``, a uniform value in [0, 1).

    Keys far above the expected cutoff are filtered out first. Otherwise every partition would send
    ``limit`` rows to a single task.
    """
    stored = store(df)
    candidates_df = stored.frame.where(sample_key * stored.rows < 2 * limit + 100)
    return candidates_df.orderBy(sample_key).limit(limit)
