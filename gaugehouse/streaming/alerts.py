"""Alert on curated daily metrics that are anomalous relative to their point-in-time baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    lit,
    min_by,
    sqrt,
    try_divide,
    zeroifnull,
)

from gaugehouse.functions.parsing import finite_or_null
from gaugehouse.functions.statistics import MIN_STDDEV, Z_THRESHOLD, zscore
from gaugehouse.operators.anomalies import ZSCORE_COLUMN
from gaugehouse.operators.history import TEMPERATURE, is_daily_metric
from gaugehouse.operators.joins import Lookup, lookup_join
from gaugehouse.operators.ordering import Running, with_running_aggregates
from gaugehouse.sources.files import StoragePath
from gaugehouse.streaming.store import (
    MergeOnReadTable,
    AffectedKeys,
    open_append_only_table,
    run_batches,
)
from gaugehouse.warehouse.table import Batch

_LOCATION_KEY = ["location_id"]
_WRITE_KEY = ("location_id", "created_at")


class AnomalyAlerts:
    """Streaming job that detects temperature anomalies in the curated table.

    Each location's history is stored as a count, mean and sum of squared deviations (``scatter``).
    Micro-batches must arrive in ``created_at`` order and keep rows with equal values together.
    """

    def __init__(
        self,
        folder: StoragePath,
        threshold: float = Z_THRESHOLD,
        min_baseline: int = 30,
    ) -> None:
        self._folder = folder
        self._threshold = threshold
        self._min_baseline = min_baseline
        self._alerts = open_append_only_table(
            folder / "alerts",
            "metric_id long, location_id long, period_start date, avg_temperature double, "
            f"n_baseline long, baseline_mean double, baseline_std double, {ZSCORE_COLUMN} double",
        )
        self._baselines = MergeOnReadTable(
            folder / "baselines",
            "location_id long, n long, mean double, scatter double",
            _LOCATION_KEY,
        )

    def run(self, climate_metrics: DataFrame) -> None:
        """Process all rows currently available in the stream."""
        daily_df = climate_metrics.filter(
            is_daily_metric() & finite_or_null(TEMPERATURE).isNotNull()
        )
        run_batches(daily_df, self._folder, self.take)

    def take(self, daily_df: DataFrame, batch: Batch) -> None:
        """Process one micro-batch of daily metrics with finite temperatures."""
        prior_stats = Lookup(self._pasts(daily_df), _LOCATION_KEY)
        deviation = col(TEMPERATURE) - col("origin")
        sums = {
            "n": count("*"),
            "sum": F.sum(deviation),
            "squares": F.sum(deviation * deviation),
        }
        agg_exprs = [expr.alias(name) for name, expr in sums.items()]
        joined_df = prior_stats.attach(daily_df, spread=["metric_id"])

        extremes = array(F.min(TEMPERATURE), F.max(TEMPERATURE)).alias("extremes")
        write_stats = joined_df.groupBy(*prior_stats.rows.columns, "created_at").agg(
            *agg_exprs, extremes
        )
        running_aggs = {name: Running(F.sum, col(name)) for name in sums}
        baseline_stats = _merge_running_stats(
            with_running_aggregates(write_stats, *_WRITE_KEY, earlier=running_aggs)
        )
        self._alerts.append(self._alerts_among(daily_df, baseline_stats), batch)
        totals = joined_df.groupBy(*prior_stats.rows.columns).agg(*agg_exprs)
        self._baselines.upsert(_merge_running_stats(totals), batch)

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self._alerts.read()

    def _pasts(self, daily_df: DataFrame) -> DataFrame:
        """Return each location's prior statistics and an ``origin`` for numerically stable sums."""
        first_temperatures = daily_df.groupBy(*_LOCATION_KEY).agg(
            min_by(TEMPERATURE, "created_at").alias("first")
        )
        stored_baselines = self._baselines.read(AffectedKeys(daily_df, _LOCATION_KEY))
        return first_temperatures.join(stored_baselines, _LOCATION_KEY, "left").select(
            *_LOCATION_KEY,
            coalesce("mean", "first").alias("origin"),
            zeroifnull("n").alias("past_n"),
            zeroifnull("scatter").alias("past_scatter"),
        )

    def _alerts_among(
        self, daily_df: DataFrame, baseline_stats: DataFrame
    ) -> DataFrame:
        def compute_zscore(temperature: Column) -> Column:
            return zscore(temperature, col("baseline_mean"), col("baseline_std"))

        baselines = baseline_stats.filter(col("n") >= self._min_baseline).select(
            *_WRITE_KEY,
            "extremes",
            col("n").alias("n_baseline"),
            col("mean").alias("baseline_mean"),
            sqrt(try_divide("scatter", col("n") - 1)).alias("baseline_std"),
        )
        # Join back to daily rows only for the few writes whose min or max temperature is anomalous.
        max_abs_zscore = greatest(
            *(F.abs(compute_zscore(col("extremes")[i])) for i in (0, 1))
        )
        has_anomaly = (col("baseline_std") >= MIN_STDDEV) & (
            max_abs_zscore >= self._threshold
        )
        candidates = lookup_join(
            daily_df, baselines.filter(has_anomaly), _WRITE_KEY, spread=["metric_id"]
        )
        scored_df = candidates.withColumn(
            ZSCORE_COLUMN, compute_zscore(col(TEMPERATURE))
        )
        return scored_df.filter(F.abs(ZSCORE_COLUMN) >= self._threshold)


def _merge_running_stats(sums: DataFrame) -> DataFrame:
    """Merge prior statistics and sums centred on their mean into ``n``, ``mean`` and ``scatter``."""
    n = col("past_n") + zeroifnull("n")
    deviation_sum = zeroifnull("sum")
    mean_shift = try_divide(deviation_sum, n)
    sum_of_squares = (
        col("past_scatter") + zeroifnull("squares") - deviation_sum * mean_shift
    )
    return sums.withColumns(
        {
            "n": n,
            "mean": col("origin") + mean_shift,
            "scatter": greatest(sum_of_squares, lit(0.0)),
        }
    )
