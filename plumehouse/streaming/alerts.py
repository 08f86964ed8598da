"""Alerts for periods in which readings exceed a gas's limit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, explode, floor, sequence

from plumehouse.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    gmt_hour,
    gmt_second,
    seconds_to_timestamp,
)
from plumehouse.operators.joins import join_skew_aware, union_all
from plumehouse.plans.readings import find_exceedances
from plumehouse.schemas import SITE_KEY, Columns, get_feed_column_types
from plumehouse.sources.dataset import GAS_READINGS
from plumehouse.sources.keyed import KeyedTable
from plumehouse.sources.scratch import staged
from plumehouse.sources.tables import Table
from plumehouse.streaming.job import StreamJob

ALERT_GAP_SECONDS = 3 * SECONDS_PER_HOUR
"""Minimum gap between consecutive exceedances that starts a new alert."""

_AREA_KEY = ("state_code", "county_code", "parameter_code")
_SPAN_COLUMNS = ("first_second", "last_second")


class ExceedanceAlerts(StreamJob):
    """Sessionize exceedances into alerts per county and gas. A late reading can extend an alert or merge two.

    Distinct site counts are not additive when alerts merge, so a second table keeps one row per alert and site. A batch
    writes only the alerts that overlap its days for each county and gas. Each alert supersedes those it covers.
    """

    input_tables = (GAS_READINGS,)
    input_columns = (
        *SITE_KEY,
        "parameter_code",
        "units_of_measure",
        "date_gmt",
        "time_gmt",
        "sample_measurement",
    )

    @property
    def alerts(self) -> KeyedTable:
        span_columns = dict.fromkeys(("first_time", "last_time"), "timestamp_ntz")
        return KeyedTable(
            self._table("alerts", {**span_columns, "sites": "bigint"}),
            _AREA_KEY,
            _drop_superseded_alerts,
        )

    @property
    def alert_sites(self) -> KeyedTable:
        columns = {
            **get_feed_column_types("site_num"),
            **dict.fromkeys(_SPAN_COLUMNS, "bigint"),
        }
        return KeyedTable(self._table("alert_sites", columns), _AREA_KEY, _merge_spans)

    def prepare(self, rows: DataFrame) -> DataFrame:
        return find_exceedances(
            rows, self.source.gas_limits(), *SITE_KEY, "date_gmt", "time_gmt"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        site_hours = batch_df.groupBy(
            *_AREA_KEY, "site_num", gmt_hour().alias("hour")
        ).agg(
            F.min(gmt_second()).alias("first_second"),
            F.max(gmt_second()).alias("last_second"),
            F.max("ratio").alias("peak_ratio"),
        )
        with staged(site_hours) as updates:
            (min_second,) = updates.agg(F.min("first_second")).first()
            if min_second is None:
                return
            existing = self.alert_sites.versions_near(updates).filter(
                col("last_second") > min_second - ALERT_GAP_SECONDS
            )
            with staged(
                _merge_spans(
                    union_all([_filter_affected_spans(existing, updates), updates])
                )
            ) as spans:
                self.alert_sites.upsert(spans)
                self.alerts.upsert(_summarise_alerts(spans))

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _table(self, name: str, columns: Columns) -> Table:
        columns = {
            **get_feed_column_types(*_AREA_KEY),
            **columns,
            "peak_ratio": "double",
        }
        return Table(self.spark, f"{self.folder}/{name}", columns, ["state_code"])


def _filter_affected_spans(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the existing spans within `ALERT_GAP_SECONDS` of a day that has updates for their area."""

    def to_epoch_day(second: Column) -> Column:
        return floor(second / SECONDS_PER_DAY)

    days = sequence(
        to_epoch_day(col("first_second") - ALERT_GAP_SECONDS),
        to_epoch_day(col("last_second") + ALERT_GAP_SECONDS),
    )
    updated_days = updates.select(
        *_AREA_KEY, to_epoch_day(col("first_second")).alias("day")
    ).distinct()
    return join_skew_aware(
        existing.withColumn("day", explode(days)),
        updated_days,
        [*_AREA_KEY, "day"],
        "left_semi",
    )


def _drop_superseded_alerts(alerts: DataFrame) -> DataFrame:
    """Drop alerts covered by another alert. For identical spans, keep the latest (most sites and highest peak)."""
    sort_order = ("first_time", *map(desc, ("last_time", "sites", "peak_ratio")))
    preceding_window = (
        Window.partitionBy(*_AREA_KEY)
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_alerts = alerts.withColumn(
        "is_covered", col("last_time") <= F.max("last_time").over(preceding_window)
    )
    return flagged_alerts.filter("is_covered IS NOT TRUE")


def _summarise_alerts(alert_sites: DataFrame) -> DataFrame:
    return alert_sites.groupBy(*_AREA_KEY, *_SPAN_COLUMNS).agg(
        seconds_to_timestamp(col("first_second")).alias("first_time"),
        seconds_to_timestamp(col("last_second")).alias("last_time"),
        count("*").alias("sites"),
        F.max("peak_ratio").alias("peak_ratio"),
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge spans into alerts and assign each site the span of its alert. This operation is idempotent.

    Spans that start in the same hour belong to the same alert and are pre-aggregated, so the window processes at
    most one row per area and hour, regardless of the number of sites.
    """
    spans = spans.withColumn(
        "start_hour", floor(col("first_second") / SECONDS_PER_HOUR)
    )
    hourly_spans = spans.groupBy(*_AREA_KEY, "start_hour").agg(
        F.min("first_second").alias("start"), F.max("last_second").alias("end")
    )
    area_window = Window.partitionBy(*_AREA_KEY).orderBy("start_hour")
    gap_seconds = col("start") - F.max("end").over(
        area_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    alert_window = Window.partitionBy(*_AREA_KEY, "alert_no")
    alerts_by_hour = (
        hourly_spans.withColumn("opens_alert", gap_seconds >= ALERT_GAP_SECONDS)
        .withColumn("alert_no", count_if("opens_alert").over(area_window))
        .withColumns(
            {
                "first_second": F.min("start").over(alert_window),
                "last_second": F.max("end").over(alert_window),
            }
        )
    )
    site_spans = join_skew_aware(
        spans.drop(*_SPAN_COLUMNS), alerts_by_hour, [*_AREA_KEY, "start_hour"]
    )
    return site_spans.groupBy(*_AREA_KEY, "site_num", *_SPAN_COLUMNS).agg(
        F.max("peak_ratio").alias("peak_ratio")
    )
