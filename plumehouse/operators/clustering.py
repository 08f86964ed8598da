"""K-means that runs to convergence and gives the same split however the rows are partitioned.

MLlib's seeding depends on the partitioning and it may leave clusters empty, so a rerun on a cluster of another size
would renumber and reshape the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    expr,
    lit,
    log,
    pmod,
    sqrt,
    xxhash64,
)

Centroid = list[float]

_HASH_RANGE = 2**52


def k_means(
    points: DataFrame, vector: str, k: int, seed: int = 0, slack: float = 0.0
) -> DataFrame:
    """Add `cluster_id`, from 0, and the `distance` to the mean of that cluster, which is also the nearest mean.

    There are `k` clusters, none empty, or as many as there are different vectors. `points` is read once per
    iteration and should be stored; only the centres leave the executors. With `slack`, it ends as soon as no point is
    farther from its own mean than from the nearest by more than that share, which saves the many last iterations.
    """
    centres: list[Centroid] = []
    seen_splits = set()
    while True:
        while len(centres) < k and (
            centre := _sample_centroid(points, vector, centres, seed)
        ):
            centres.append(centre)
        if not centres:
            return points.withColumns({"cluster_id": lit(0), "distance": lit(0.0)})
        mean = expr(
            f"array({', '.join(f'avg({vector}[{place}])' for place in range(len(centres[0])))})"
        )
        split = _assign_clusters(points, vector, centres)
        # The sum of its members' hashes stands for a cluster. A split that comes again has converged.
        clusters = (
            split.groupBy("cluster_id").agg(mean, F.sum(F.hash(vector))).collect()
        )
        _, centres, members = map(list, zip(*sorted(clusters)))
        if tuple(members) in seen_splits:
            return _assign_clusters(points, vector, centres)
        seen_splits.add(tuple(members))
        if slack and len(centres) == k:
            squares = _squared_distances(vector, centres)
            measured = split.withColumn("distance", sqrt(squares[col("cluster_id")]))
            if measured.filter(
                col("distance") > (1 + slack) * sqrt(array_min(squares))
            ).isEmpty():
                return measured


def _assign_clusters(
    points: DataFrame, vector: str, centres: list[Centroid]
) -> DataFrame:
    nearest = array_min("_squares")
    return (
        points.withColumn("_squares", _squared_distances(vector, centres))
        .withColumn("cluster_id", (array_position("_squares", nearest) - 1).cast("int"))
        .withColumn("distance", sqrt(nearest))
        .drop("_squares")
    )


def _squared_distances(vector: str, centres: list[Centroid]) -> Column:
    literal = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centre)})" for centre in centres
    )
    squares = f"zip_with({vector}, centre, (a, b) -> (a - b) * (a - b))"
    return expr(
        f"transform(array({literal}), centre -> aggregate({squares}, 0D, (total, term) -> total + term))"
    )


def _sample_centroid(
    points: DataFrame, vector: str, centres: list[Centroid], seed: int
) -> Centroid | None:
    """A k-means++ draw: a point, with a chance that grows with its squared distance from the centres so far.

    Each point draws an exponential waiting time from a hash of itself, and the shortest wait wins.
    """
    uniform = (
        pmod(xxhash64(lit(seed), lit(len(centres)), vector), lit(_HASH_RANGE)) + 1
    ) / _HASH_RANGE
    weight = array_min(_squared_distances(vector, centres)) if centres else lit(1.0)
    drawn = (
        points.filter(weight > 0)
        .orderBy(-log(uniform) / weight, vector)
        .select(vector)
        .first()
    )
    return drawn and drawn[0]
