"""K-means without empty clusters, and nearest-centre assignment as a column expression."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, col, lit, struct

Centres = list[tuple[float, ...]]


def find_centres(
    points: DataFrame, feature_cols: Sequence[str], num_clusters: int, seed: int = 0
) -> Centres:
    """Return `num_clusters` cluster centres in ascending order, or one per distinct point if there are fewer.

    MLlib may return too few centres or an empty cluster. Each missing centre is placed on the point
    farthest from its nearest existing centre.
    """
    if points.isEmpty():
        return []
    vectors = points.select(array_to_vector(array(*feature_cols)).alias("features"))
    model = KMeans(k=num_clusters, seed=seed, maxIter=50).fit(vectors)
    centres_with_sizes = zip(model.clusterCenters(), model.summary.clusterSizes)
    centres = [tuple(centre.tolist()) for centre, size in centres_with_sizes if size]
    while len(centres) < num_clusters:
        distance = nearest_centre(feature_cols, centres)["squared_distance"]
        farthest = (
            points.filter(distance > 0)
            .orderBy(distance.desc(), *feature_cols)
            .select(*feature_cols)
            .first()
        )
        if farthest is None:
            break
        centres.append(tuple(farthest))
        non_empty_clusters = (
            points.select(nearest_centre(feature_cols, centres)["number"])
            .distinct()
            .collect()
        )
        centres = [centres[row[0]] for row in non_empty_clusters]
    return sorted(centres)


def nearest_centre(feature_cols: Sequence[str], centres: Centres) -> Column:
    """Return `struct(squared_distance, number, centre)` for the cluster centre nearest to each row."""
    candidates = []
    for cluster_id, centre in enumerate(centres):
        deltas = [col(name) - value for name, value in zip(feature_cols, centre)]
        candidates.append(
            struct(
                sum(delta * delta for delta in deltas),
                lit(cluster_id),
                lit(list(centre)),
            )
        )
    schema = "struct<squared_distance: double, number: int, centre: array<double>>"
    return array_min(array(*candidates).cast(f"array<{schema}>"))
