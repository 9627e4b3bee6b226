"""Per-driver markups, controlling for the price level of the time windows in which each driver works.

Every residual is modelled as a driver's markup plus a window's price level, with a ridge penalty on both. Given the
levels, the optimal markups are shrunken means, so only the levels have to be solved for. The conjugate gradient solver
keeps its state in one row per window:

- `level`: the current estimate.
- `shortfall`: the residual of the window's equation at that estimate.
- `direction`: the search direction for the next step.
- `margin`: the diagonal dominance margin, by which the diagonal coefficient exceeds all the others combined. The
  largest `shortfall / margin` therefore bounds the error of every level, and so of every markup.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregauge.functions.clock import floor_time
from faregauge.models.fare import score_complete_rides
from faregauge.models.linear import LinearModel
from faregauge.operators.frames import cached, checkpoint_eagerly
from faregauge.operators.joins import join_lookup
from faregauge.operators.windows import WINDOW_LENGTH


def fit_driver_markups(
    rides: DataFrame,
    model: LinearModel,
    penalty: float = 10.0,
    tolerance: float = 0.005,
    max_steps: int = 1000,
) -> DataFrame:
    """Return each driver's `n_rides`, `mean_residual` and a `markup` guaranteed within `tolerance` USD of the optimum.

    The rides are aggregated once to a cell per driver and window. This limits skew: a fleet account has no more cells
    than a driver who is always on duty. The cells stay partitioned by driver, so each iteration scans them once and
    shuffles only per-window rows.
    """
    totals = (
        score_complete_rides(rides, model, "driver_id", "event_time")
        .groupBy(
            "driver_id", floor_time("event_time", WINDOW_LENGTH).alias("window_start")
        )
        .agg(F.count("*").alias("n"), F.sum("residual").alias("total"))
    )
    with cached(
        totals.repartition("driver_id").sortWithinPartitions("driver_id")
    ) as cells:
        windows = checkpoint_eagerly(_initial_estimate(cells, penalty))
        solver = _PriceLevelSolver(cells, penalty, windows.count())
        n_rides = F.sum("n")
        markups = (
            solver.cells_with(solver.run(windows, tolerance, max_steps), "level")
            .groupBy("driver_id")
            .agg(
                n_rides.alias("n_rides"),
                (F.sum("total") / n_rides).alias("mean_residual"),
                (
                    F.sum(F.col("total") - F.col("n") * F.col("level"))
                    / (n_rides + penalty)
                ).alias("markup"),
            )
        )
        return checkpoint_eagerly(markups)


@dataclass(frozen=True)
class _PriceLevelSolver:
    cells: DataFrame
    penalty: float
    n_windows: int

    def cells_with(self, windows: DataFrame, column: str) -> DataFrame:
        lookup = windows.select("window_start", "n_drivers", column)
        return join_lookup(
            self.cells, lookup, ["window_start"], "n_drivers", self.n_windows
        )

    def run(self, windows: DataFrame, tolerance: float, max_steps: int) -> DataFrame:
        residual = F.col("shortfall")
        direction = F.col("direction")
        response = F.col("response")
        preconditioned = residual / F.col("weight")
        convergence_metrics = F.sum(residual * preconditioned), F.max(
            F.abs(residual) / F.col("margin")
        )
        previous_sq_norm = 1.0
        for _ in range(max_steps):
            sq_norm, error_bound = windows.agg(*convergence_metrics).first()
            if error_bound is None or error_bound <= tolerance:
                return windows
            with_direction = windows.withColumn(
                "direction", preconditioned + sq_norm / previous_sq_norm * direction
            )
            with_response = checkpoint_eagerly(self._with_response(with_direction))
            step_size = (
                sq_norm / with_response.agg(F.sum(direction * response)).first()[0]
            )
            updates = {
                "level": F.col("level") + step_size * direction,
                "shortfall": residual - step_size * response,
            }
            windows = with_response.withColumns(updates)
            previous_sq_norm = sq_norm
        raise RuntimeError(
            f"the markups were not within {tolerance} USD after {max_steps} steps"
        )

    def _with_response(self, windows: DataFrame) -> DataFrame:
        """Add `response`, the system matrix times `direction`: the drop in each window's `shortfall` per unit step."""
        absorbed = (
            self.cells_with(windows, "direction")
            .withColumn(
                "absorbed",
                _absorbed_by_markup(F.col("n") * F.col("direction"), self.penalty),
            )
            .groupBy("window_start")
            .agg(F.sum("absorbed").alias("absorbed"))
        )
        response = F.col("weight") * F.col("direction") - F.col("absorbed")
        return (
            windows.join(absorbed.hint("merge"), "window_start")
            .withColumn("response", response)
            .drop("absorbed")
        )


def _initial_estimate(cells: DataFrame, penalty: float) -> DataFrame:
    n, total = F.col("n"), F.col("total")
    return (
        cells.withColumns(
            {
                "total_left": total - _absorbed_by_markup(total, penalty),
                "n_left": n - _absorbed_by_markup(n, penalty),
            }
        )
        .groupBy("window_start")
        .agg(
            F.count("*").alias("n_drivers"),
            (F.sum(n) + penalty).alias("weight"),
            F.sum("total_left").alias("shortfall"),
            (F.sum("n_left") + penalty).alias("margin"),
        )
        .withColumns({"level": F.lit(0.0), "direction": F.lit(0.0)})
    )


def _absorbed_by_markup(amount: Column, penalty: float) -> Column:
    """Return the part of a cell's `amount` explained by the driver's markup, fitted over all of that driver's cells."""
    driver_window = Window.partitionBy("driver_id")
    return (
        F.col("n")
        * F.sum(amount).over(driver_window)
        / (F.sum("n").over(driver_window) + penalty)
    )
