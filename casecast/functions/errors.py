"""Regression error metrics, as aggregate expressions that can share a single ``agg`` call."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt, try_divide, when

from casecast.functions.aggregates import centered_sum_of_squares, mean
from casecast.functions.columns import ColumnOrName, column


def squared_error(
    actual: ColumnOrName = "actual", prediction: ColumnOrName = "prediction"
) -> Column:
    """Return the per-row squared error, or null if either input is null."""
    residual = column(actual) - column(prediction)
    return residual * residual


class ErrorMetrics:
    """Aggregate metrics over the rows that have both an actual value and a prediction.

    Each method returns an aliased column. If no rows qualify, all metrics except the count are null.
    """

    def __init__(
        self, actual: ColumnOrName = "actual", prediction: ColumnOrName = "prediction"
    ):
        actual = column(actual)
        prediction = column(prediction)
        self._actual = when(prediction.isNotNull(), actual)
        self._error = prediction - actual
        self._squared = self._error * self._error

    def count(self) -> Column:
        """Return the number of scored rows."""
        return F.count(self._error).alias("n_rows")

    def mean_actual(self) -> Column:
        """Return the mean of the actual values."""
        return mean(self._actual).alias("mean_actual")

    def bias(self) -> Column:
        """Return the mean signed error (prediction minus actual)."""
        return avg(self._error).alias("bias")

    def mae(self) -> Column:
        """Return the mean absolute error."""
        return avg(F.abs(self._error)).alias("mae")

    def mse(self) -> Column:
        """Return the mean squared error."""
        return avg(self._squared).alias("mse")

    def rmse(self) -> Column:
        """Return the root mean squared error."""
        return sqrt(self.mse()).alias("rmse")

    def residual_ss(self) -> Column:
        """Return the residual sum of squares."""
        return F.sum(self._squared).alias("residual_ss")

    def total_ss(self) -> Column:
        """Return the total sum of squares of the actual values about their mean."""
        return centered_sum_of_squares(self._actual).alias("total_ss")

    def r2(self) -> Column:
        """Return R2 as ``1 - residual_ss / total_ss``, or null if the actuals are constant.

        The result can be negative. It differs from SQL's ``regr_r2``, a squared correlation.
        """
        return (1 - try_divide(self.residual_ss(), self.total_ss())).alias("r2")
