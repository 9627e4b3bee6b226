"""Error metrics over a model's residuals (actual minus predicted). The aggregates ignore null residuals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FLOAT_TOLERANCE = 0.000001


def root_mean_square(value: Column) -> Column:
    """Compute the root mean square of a column."""
    return F.sqrt(F.avg(value * value))


def bias() -> Column:
    """Compute the mean of the `residual` column."""
    return F.avg("residual").alias("bias")


def mae() -> Column:
    """Compute the mean absolute error from the `residual` column."""
    return F.avg(F.abs("residual")).alias("mae")


def rmse() -> Column:
    """Compute the root mean squared error from the `residual` column."""
    return root_mean_square(F.col("residual")).alias("rmse")


def zero_if_negligible(amount: Column) -> Column:
    """Replace a USD difference with 0 if it is small enough to be caused by floating-point summation order."""
    return F.when(F.abs(amount) < FLOAT_TOLERANCE, 0.0).otherwise(amount)
