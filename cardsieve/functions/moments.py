"""Mean and standard deviation aggregates that are exact for constant columns.

Spark's built-ins leave a rounding error of about 1e-17 on constant columns. Dividing by such a
standard deviation would turn a zero-variance feature into noise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _has_variance(values: Column | str) -> Column:
    return F.min(values) < F.max(values)


def mean(values: Column | str) -> Column:
    """Return the mean, or null if there are no values."""
    return F.when(_has_variance(values), F.avg(values)).otherwise(F.min(values))


def population_deviation(values: Column | str) -> Column:
    """Return the population standard deviation, or null if there are no values."""
    return F.stddev_pop(values) * _has_variance(values).cast("int")


def sample_deviation(values: Column | str) -> Column:
    """Return the sample standard deviation, or null if there are fewer than two values."""
    return F.stddev_samp(values) * _has_variance(values).cast("int")
