"""Cluster sites by the shape of their diurnal ozone profile, e.g. flat at hilltop sites and peaked at urban ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
)

from plumehouse.functions.clock import HOURS_PER_DAY, local_hour
from plumehouse.functions.values import all_present
from plumehouse.operators.clustering import k_means
from plumehouse.plans.readings import filter_ozone
from plumehouse.schemas import SITE_KEY
from plumehouse.sources.scratch import materialize

# Floating-point means depend on summation order. Round them so that identical profiles compare equal in every run.
_PROFILE_DECIMALS = 9

# A site may be this much farther from its assigned centroid than from the nearest centroid.
_CONVERGENCE_TOLERANCE = 0.005


def compute_daily_profiles(gases: DataFrame) -> DataFrame:
    """Compute a `profile` of mean-centred hourly averages for each site with ozone data in all 24 local hours."""
    hourly_means = (
        filter_ozone(gases)
        .groupBy(*SITE_KEY, local_hour().alias("local_hour"))
        .agg(avg("ozone_ppb").alias("level"))
        .filter(all_present("local_hour"))
    )
    cycles = hourly_means.groupBy(*SITE_KEY).agg(
        sort_array(collect_list(struct("local_hour", "level"))).alias("cycle"),
        avg("level").alias("average"),
    )
    profile = transform(
        "cycle.level", lambda level: F.round(level - col("average"), _PROFILE_DECIMALS)
    )
    return cycles.filter(size("cycle") == HOURS_PER_DAY).select(
        *SITE_KEY, profile.alias("profile")
    )


def cluster_sites(gases: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each site's k-means cluster, the L2 norm of its profile, and its distance from the cluster centroid."""
    clustered = k_means(
        materialize(compute_daily_profiles(gases)),
        "profile",
        num_clusters,
        slack=_CONVERGENCE_TOLERANCE,
    )
    norm = sqrt(aggregate("profile", lit(0.0), lambda acc, x: acc + x * x))
    return clustered.select(
        *SITE_KEY, norm.alias("profile_norm"), "cluster_id", "distance"
    )
