"""Cluster epicentres into seismic zones using k-means on latitude and longitude.

Every k-means iteration scans all events, so good initialisation matters. The initial centres are fitted on a
fixed-size grid summary, after which one or two passes over the events are usually enough to converge.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakehouse.functions.geo import grid_cell_columns
from quakehouse.session import register_pickle_by_value
from quakehouse.sources.scratch import stage

register_pickle_by_value(__name__)

_SUMMARY_CELLS_PER_SIDE = 160
_NUM_RESTARTS = 9
_SUMMARY_ITERATIONS = 100


def epicentre_zones(
    events: DataFrame, zones: int = 12, tolerance: float = 0.005, seed: int = 0
) -> DataFrame:
    """Assign each event to its nearest centre. Every centre is within ``tolerance`` degrees of the mean of its events.

    Fewer zones than requested are returned only if there are not enough distinct epicentres.
    """
    points = stage(events.select("fila", "latitud", "longitud"))
    centres = _initialise_centres(points, zones, seed)
    while True:
        assignments = _assign_zones(points, centres)
        means = (
            assignments.groupBy("zona")
            .agg(F.avg("latitud"), F.avg("longitud"))
            .collect()
        )
        new_centres = np.array([mean for _, *mean in sorted(means)])
        if len(new_centres) and (
            len(new_centres) < len(centres)
            or np.hypot(*(new_centres - centres).T).max() > tolerance
        ):
            centres = new_centres
        elif (
            len(new_centres) < zones
            and (extended_centres := _add_farthest_centre(assignments, centres))
            is not None
        ):
            centres = extended_centres
        else:
            return assignments


def _assign_zones(points: DataFrame, centres: np.ndarray) -> DataFrame:
    latitudes, longitudes = centres.T.tolist()
    offsets = [
        (F.col("latitud") - lat, F.col("longitud") - lon)
        for lat, lon in zip(latitudes, longitudes)
    ]
    return (
        points.withColumn(
            "distances", F.array(*(dlat * dlat + dlon * dlon for dlat, dlon in offsets))
        )
        .withColumn(
            "zona",
            (F.array_position("distances", F.array_min("distances")) - 1).cast("int"),
        )
        .withColumns(
            {
                "centro_lat": F.get(F.lit(latitudes), "zona"),
                "centro_lon": F.get(F.lit(longitudes), "zona"),
            }
        )
        .drop("distances")
    )


def _add_farthest_centre(
    assignments: DataFrame, centres: np.ndarray
) -> np.ndarray | None:
    """Add the epicentre farthest from its centre, among zones with multiple epicentres. Return None if there are none."""
    epicentre = F.array("latitud", "longitud")
    distance = F.hypot(
        F.col("latitud") - F.col("centro_lat"), F.col("longitud") - F.col("centro_lon")
    )
    zone_stats = assignments.groupBy("zona").agg(
        F.max(F.struct(distance, epicentre)).alias("farthest"),
        (F.min(epicentre) != F.max(epicentre)).alias("several"),
    )
    farthest = zone_stats.where("several").agg(F.max("farthest")).first()[0]
    return np.vstack([centres, farthest[1]]) if farthest else None


def _initialise_centres(points: DataFrame, zones: int, seed: int) -> np.ndarray:
    """Run weighted k-means restarts in parallel on the grid cell centroids and return the lowest-cost centres."""
    extent = points.agg(
        F.greatest(*(F.max(name) - F.min(name) for name in ("latitud", "longitud")))
    ).first()[0]
    if extent is None:
        return np.zeros((1, 2))
    summary = points.groupBy(
        *grid_cell_columns((extent or 1.0) / _SUMMARY_CELLS_PER_SIDE)
    ).agg(
        F.avg("latitud").alias("latitud"),
        F.avg("longitud").alias("longitud"),
        F.count("*").alias("weight"),
    )
    restarts = summary.withColumn(
        "start", F.explode(F.lit(list(range(_NUM_RESTARTS))))
    ).groupBy("start")
    results = restarts.applyInArrow(
        lambda cells: _run_kmeans(cells, zones, seed),
        "cost double, centres array<array<double>>",
    )
    return np.array(results.orderBy("cost", "centres").first().centres)


def _run_kmeans(cells: pa.Table, zones: int, seed: int) -> pa.Table:
    cells = cells.sort_by([("cell_y", "ascending"), ("cell_x", "ascending")])
    centroids = np.column_stack([cells["latitud"], cells["longitud"]])
    weights = cells["weight"].to_numpy()
    if restart_id := cells["start"][0].as_py():
        centres = _init_kmeans_plus_plus(
            centroids, weights, zones, np.random.default_rng([seed, restart_id])
        )
    else:
        centres = _init_longitude_strips(centroids, weights, zones)
    cost, centres = _run_lloyd_iterations(centroids, weights, centres)
    return pa.table({"cost": [cost], "centres": [centres.tolist()]})


def _squared_distances(centroids: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centroids[:, :1] - centres[:, 0]) ** 2 + (
        centroids[:, 1:] - centres[:, 1]
    ) ** 2


def _weighted_means(
    centroids: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    total_weights = np.bincount(labels, weights)
    weighted_sums = np.column_stack(
        [np.bincount(labels, weights * axis) for axis in centroids.T]
    )
    return weighted_sums[total_weights > 0] / total_weights[total_weights > 0, None]


def _init_kmeans_plus_plus(
    centroids: np.ndarray, weights: np.ndarray, zones: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres with k-means++ (Arthur and Vassilvitskii, 2007)."""
    centre_indices: list[int] = []
    sampling_weights = weights
    while len(centre_indices) < zones and sampling_weights.any():
        centre_indices.append(
            rng.choice(len(centroids), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            centroids, centroids[centre_indices]
        ).min(axis=1)
    return centroids[centre_indices]


def _init_longitude_strips(
    centroids: np.ndarray, weights: np.ndarray, zones: int
) -> np.ndarray:
    """Use the means of equal-weight longitude strips as initial centres, which works well for events along a coast."""
    lon_order = np.argsort(centroids[:, 1])
    cumulative_share = (
        np.cumsum(weights[lon_order]) - weights[lon_order] / 2
    ) / weights.sum()
    return _weighted_means(
        centroids[lon_order], weights[lon_order], (cumulative_share * zones).astype(int)
    )


def _run_lloyd_iterations(
    centroids: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm on the grid summary and return the weighted sum of squared distances and the centres."""
    for _ in range(_SUMMARY_ITERATIONS):
        distances = _squared_distances(centroids, centres)
        previous_centres = centres
        centres = _weighted_means(centroids, weights, distances.argmin(axis=1))
        if np.array_equal(previous_centres, centres):
            break
    return float(weights @ distances.min(axis=1)), centres
