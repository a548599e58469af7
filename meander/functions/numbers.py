"""Predicates on floating-point columns. They rely on Spark ordering NaN above infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column) -> Column:
    return F.abs(number) < math.inf


def is_valid_weight(number: Column) -> Column:
    """Check that a number is finite and positive, as required for weighted sampling."""
    return (number > 0) & (number < math.inf)
