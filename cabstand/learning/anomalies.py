"""Unsupervised anomaly scoring for trips."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.operators.ranking import add_cumulative_ranks, value_at_rank
from cabstand.sources.tables import materialize

# Measures are compared on a log scale, in bins 2% wide.
_BINS_PER_LOG = 50
# Floor for peer groups with no variance, such as flat fares: an 8% difference counts as one standard deviation.
_MIN_SPREAD = 4
_IQR_PER_SIGMA = 1.349
_PEER_GROUPS = ("close", "loose")


def _log_bin_sql(column: str, bins_per_log: int) -> str:
    """Build SQL that bins a column on a signed log scale, which supports zero and negative values."""
    return f"CAST(rint({bins_per_log} * sign({column}) * log1p(abs({column}))) AS INT)"


class Signal(NamedTuple):
    """A measure and its peer grouping keys. ``loose_peers`` is the fallback when there are too few close peers."""

    measure: str
    close_peers: tuple[str, ...]
    loose_peers: tuple[str, ...]


SIGNALS = {
    "fare": Signal(
        "fare_amount",
        (
            "rate_code_id",
            _log_bin_sql("trip_distance", 8),
            _log_bin_sql("trip_duration_minutes", 4),
        ),
        (_log_bin_sql("trip_distance", 2),),
    ),
    "duration": Signal(
        "trip_duration_minutes",
        (
            _log_bin_sql("trip_distance", 4),
            "weekday(pickup_datetime) >= 5",
            "hour(pickup_datetime)",
        ),
        (_log_bin_sql("trip_distance", 2),),
    ),
    "distance": Signal(
        "trip_distance",
        ("pickup_location_id", "dropoff_location_id"),
        ("pickup_borough", "dropoff_borough"),
    ),
}


def anomaly_scores(trips: DataFrame, min_peers: int = 20) -> DataFrame:
    """Score each fact row by how far its fare, duration and distance deviate from those of its peer group.

    Peers share the rate code, distance and duration for the fare signal, the distance and hour for the duration
    signal, and the route for the distance signal. Each ``SIGNAL_deviation`` is a robust z-score based on the peers'
    median and IQR, so outliers do not shift the baseline; it is null if the measure is null. ``anomaly_score`` is the
    L2 norm of the deviations and ``main_signal`` names the largest. A trip with fewer than ``min_peers`` close peers
    falls back to its loose peer group, and then to all trips regardless of their count.
    """
    measures = (_bin_signal(signal).alias(name) for name, signal in SIGNALS.items())
    binned = materialize(
        trips.select("trip_id", "service_type", "pickup_datetime", *measures),
        "trip-measures",
    )
    bins = binned.unpivot([], list(SIGNALS), "signal", "measure").select(
        "signal", "measure.*"
    )
    histogram = materialize(
        bins.where("step IS NOT NULL").groupBy(*bins.columns).count(), "trip-histogram"
    )

    # Resolve fallbacks per peer group, so trips are joined once per signal and never on a constant join key.
    stats = histogram.select("signal", *_PEER_GROUPS).distinct()
    for group in _PEER_GROUPS:
        peer_stats = _compute_peer_stats(histogram, "signal", group).where(
            F.col("n") >= min_peers
        )
        peer_stats = peer_stats.select(
            "signal", group, F.col("norm").alias(f"{group}_norm")
        )
        stats = stats.join(peer_stats, ["signal", group], "left")
    stats = materialize(
        stats.withColumn(
            "norm", F.coalesce(*(f"{group}_norm" for group in _PEER_GROUPS))
        ),
        "trip-norms",
    )
    global_stats = {
        row.signal: row.norm
        for row in _compute_peer_stats(histogram, "signal").collect()
    }

    deviations = {}
    for name in SIGNALS:
        join_keys = {f"{name}_{group}": F.col(name)[group] for group in _PEER_GROUPS}
        lookup = (
            stats.where(F.col("signal") == name)
            .select(*_PEER_GROUPS, "norm")
            .toDF(*join_keys, f"{name}_norm")
        )
        binned = binned.withColumns(join_keys).join(lookup, list(join_keys), "left")
        median, spread = (
            F.coalesce(
                F.col(f"{name}_norm")[field],
                F.lit(global_stats[name][field] if name in global_stats else None),
            )
            for field in ("median", "spread")
        )
        deviations[f"{name}_deviation"] = (F.col(name)["step"] - median) / spread
    abs_z_scores = {
        name: F.coalesce(F.abs(f"{name}_deviation"), F.lit(0.0)) for name in SIGNALS
    }
    largest = F.greatest(
        *(
            F.struct(z.alias("size"), F.lit(name).alias("name"))
            for name, z in abs_z_scores.items()
        )
    )
    return binned.withColumns(deviations).select(
        "trip_id",
        "service_type",
        "pickup_datetime",
        F.sqrt(sum(z * z for z in abs_z_scores.values())).alias("anomaly_score"),
        F.when(largest["size"] > 0, largest["name"]).alias("main_signal"),
        *deviations,
    )


def _bin_signal(signal: Signal) -> Column:
    """Return a struct of the signal's bin index (``step``) and its hashed ``close`` and ``loose`` peer group keys."""
    hashes = (
        F.expr(
            f"xxhash64({', '.join(f'{key}, ({key}) IS NULL' for key in keys)})"
        ).alias(group)
        for group, keys in zip(_PEER_GROUPS, (signal.close_peers, signal.loose_peers))
    )
    return F.struct(
        F.expr(_log_bin_sql(signal.measure, _BINS_PER_LOG)).alias("step"), *hashes
    )


def _compute_peer_stats(histogram: DataFrame, *keys: str) -> DataFrame:
    """Compute each group's trip count ``n`` and a ``norm`` struct of its ``median`` and IQR-based ``spread``."""
    ranked = add_cumulative_ranks(
        histogram.groupBy(*keys, "step").agg(F.sum("count").alias("count")),
        keys,
        "step",
    )
    q1, median, q3 = (
        value_at_rank("step", F.expr(f"({quartile} * n + 3) DIV 4"))
        for quartile in (1, 2, 3)
    )
    spread = F.greatest((q3 - q1) / _IQR_PER_SIGMA, F.lit(_MIN_SPREAD))
    stats = F.struct(median.alias("median"), spread.alias("spread"))
    return ranked.groupBy(*keys).agg(F.max("n").alias("n"), stats.alias("norm"))
