"""Classification of a batch of revisions before it is merged, to help decide which years to restate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    count,
    desc,
    expr,
    first,
    isnull,
    lit,
    struct,
    when,
)

from plumehouse.functions.values import finite
from plumehouse.operators.joins import prefilter_by_keys, union_all
from plumehouse.plans.revisions.current import PRECEDENCE, versions_of, without_key
from plumehouse.plans.revisions.gathering import GATHERED_KEY, gather_versions, site_day


def count_by_kind(revisions: DataFrame, readings: DataFrame) -> DataFrame:
    """Count revisions per feed, year and kind, and report the largest absolute change from the feed value.

    Each revision is compared with the feed's highest-precedence version and classified as `no_key`, `new_reading`,
    `stale` (older date of last change), `resend` (same value and unit), `withdrawal` (null value) or otherwise
    `correction`. `max_change` covers only finite values in an unchanged unit.
    """
    incoming = versions_of(revisions).withColumn("is_revision", lit(True))
    versions = gather_versions(
        union_all(
            [prefilter_by_keys(versions_of(readings), incoming, [site_day()]), incoming]
        )
    )
    feed_first_window = Window.partitionBy(*GATHERED_KEY).orderBy(
        asc_nulls_first("is_revision"), *map(desc, PRECEDENCE)
    )
    running_window = feed_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    current_version = first(when(isnull("is_revision"), struct(*PRECEDENCE))).over(
        running_window
    )

    same_unit = expr("units_of_measure <=> held.units_of_measure")
    kind = (
        when(isnull("held"), "new_reading")
        .when(array("date_of_last_change") < array("held.date_of_last_change"), "stale")
        .when(
            same_unit & expr("sample_measurement <=> held.sample_measurement"), "resend"
        )
        .when(isnull("sample_measurement"), "withdrawal")
        .otherwise("correction")
    )
    change = when(
        same_unit,
        F.abs(
            finite("sample_measurement").cast("double")
            - finite("held.sample_measurement")
        ),
    )
    classified = (
        versions.withColumn("held", current_version)
        .filter("is_revision")
        .withColumns({"kind": kind, "change": change})
    )
    return (
        union_all(
            [classified, without_key(revisions).withColumn("kind", lit("no_key"))]
        )
        .groupBy("feed", "extracted_year", "kind")
        .agg(count("*").alias("revisions"), F.max("change").alias("max_change"))
    )
