"""Market segments: k-means on each current vehicle's price, model year and insurance cost.

Spark's built-in k-means samples its initial centroids per partition, so its results depend on the
file layout. This module initializes centroids from a coarse histogram of all vehicles instead, then
refines them by iterating over the full table.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.models.effects import stable_sum
from frota.plans import gold
from frota.plans.insurance import insurance_stats
from frota.plans.prices import VALID_YEAR_RANGE, VEHICLE_KEYS, get_current_prices
from frota.sources.lake import Lake, Output
from frota.sources.run_log import logged_run
from frota.sources.scratch import create_small_dataframe, staged_table
from frota.sources.tables import Source, read_table

SEGMENTS = "models.vehicle_segments"

_COST = "premio_anual_vs_valor_pct"
_SCHEMA = (
    "segment int, centre array<double>, mean array<double>, deviation array<double>"
)

# Features are clipped to six standard deviations, so the coarsest histogram has at most 25 ** 3
# bins. Narrower bins are tried only while there are fewer non-empty bins than segments.
_REACH, _CELL_WIDTHS = 6, (0.5, 0.02, 0.001)
_STARTS, _START_PASSES = 12, 25

# Convergence tolerance (centroid shift in standard deviations) and iteration limit. Failure to
# converge raises an error.
_SETTLED, _MOST_PASSES = 0.02, 1_000


def _features() -> list[Column]:
    return [F.ln("valor_fipe"), F.col("ano_modelo").cast("double"), F.ln(_COST)]


@dataclass(frozen=True)
class Segmentation:
    """Feature scaling parameters and one centroid per segment, in standardized units."""

    mean: list[float]
    deviation: list[float]
    centres: list[list[float]]

    @classmethod
    def load(cls, lake: Lake) -> "Segmentation":
        """Load the stored model, which can assign new vehicles to segments."""
        rows = lake.read(SEGMENTS).orderBy("segment").collect()
        return cls(
            rows[0]["mean"], rows[0]["deviation"], [row["centre"] for row in rows]
        )

    def store(self, lake: Lake) -> None:
        rows = [
            (n, centroid, self.mean, self.deviation)
            for n, centroid in enumerate(self.centres, 1)
        ]
        lake.replace(SEGMENTS, create_small_dataframe(lake.spark, rows, _SCHEMA))

    def scaled(self) -> list[Column]:
        """Return the features as z-scores; a constant feature becomes 0."""
        feature_stats = zip(_features(), self.mean, self.deviation, strict=True)
        return [
            (feature - mean) / (stddev or 1) for feature, mean, stddev in feature_stats
        ]

    def segment(self) -> Column:
        """Return the 1-based index of the nearest centroid."""
        scaled = self.scaled()

        def squared_distance(centroid: list[float]) -> Column:
            return sum(
                (value - coord) ** 2
                for value, coord in zip(scaled, centroid, strict=True)
            )

        distances = F.array(*map(squared_distance, self.centres))
        return F.array_position(distances, F.array_min(distances)).cast("int")


def fit_segments(vehicles: DataFrame, count: int) -> Segmentation:
    """Cluster the vehicles and order the segments by mean price."""
    moments = [
        F.array(*(F.round(F.zeroifnull(moment(feature)), 6) for feature in _features()))
        for moment in (F.avg, F.stddev_pop)
    ]
    model = Segmentation(
        *vehicles.agg(*moments).first(), centres=[[0.0] * len(_features())]
    )
    centroid = F.array(*(stable_sum(x) / F.count("*") for x in model.scaled())).alias(
        "centroid"
    )

    clipped = [
        F.greatest(F.least(x, F.lit(_REACH)), F.lit(-_REACH)) for x in model.scaled()
    ]
    for width in _CELL_WIDTHS:
        bins = vehicles.groupBy(*(F.rint(x / width) for x in clipped))
        bins = bins.agg(centroid, F.count("*").alias("size"))
        histogram = sorted(bins.select("centroid", "size").collect())
        if len(histogram) >= count:
            break
    if not histogram:
        return model
    centroids = _init_centroids(*map(np.array, zip(*histogram, strict=True)), count)

    for _ in range(_MOST_PASSES):
        model = replace(model, centres=centroids.tolist())
        by_segment = vehicles.groupBy(model.segment().alias("segment"))
        clusters = by_segment.agg(
            centroid, F.avg("valor_fipe").alias("price")
        ).collect()
        clusters.sort(key=lambda row: (row["price"], row["segment"]))
        prev_centroids = centroids[[row["segment"] - 1 for row in clusters]]
        centroids = np.array([row["centroid"] for row in clusters])
        if np.abs(centroids - prev_centroids).max() < _SETTLED:
            return replace(model, centres=prev_centroids.tolist())
    raise RuntimeError(f"the segments did not settle in {_MOST_PASSES} passes")


def _init_centroids(points: np.ndarray, sizes: np.ndarray, count: int) -> np.ndarray:
    """Return the best of several k-means++ runs (Arthur and Vassilvitskii, 2007) on the histogram."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids, weights = points[:0], sizes
        while len(centroids) < count and weights.any():
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
            weights = sizes * squared_distances(centroids).min(axis=1)
        for _ in range(_START_PASSES):
            labels = squared_distances(centroids).argmin(axis=1)
            for label in np.unique(labels):
                mask = labels == label
                centroids[label] = sizes[mask] @ points[mask] / sizes[mask].sum()
        return centroids

    runs = (run_kmeans() for _ in range(_STARTS))
    return min(
        runs, key=lambda centroids: sizes @ squared_distances(centroids).min(axis=1)
    )


def vehicle_segments(
    spark: SparkSession, source: Source, output: Output = None, count: int = 5
) -> DataFrame:
    """Cluster the current, insured vehicles into segments numbered by ascending mean price."""
    with logged_run(spark, output, "vehicle_segments") as lake:
        prices = get_current_prices(read_table(spark, source, "raw_fipe"))
        insured = gold.with_cost_ratio(
            gold.with_insurance(prices, insurance_stats(spark, source))
        )
        valid = insured.filter(
            F.col("ano_modelo").between(*VALID_YEAR_RANGE) & (F.col(_COST) > 0)
        )
        vehicles = staged_table(valid.select(*VEHICLE_KEYS, "valor_fipe", _COST))
        model = fit_segments(vehicles, count)
        model.store(lake)
        return vehicles.withColumn("segment", model.segment())
