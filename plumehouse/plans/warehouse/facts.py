"""Build fact rows from observations for the yearly load."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, desc, lit, when

from plumehouse.functions.keys import hash_key
from plumehouse.functions.values import all_present
from plumehouse.operators.dealing import rows_per_task
from plumehouse.operators.joins import (
    broadcast_limit,
    apply_join_hint,
    join_null_safe,
    repeat_rows,
    total_bytes,
)
from plumehouse.plans.warehouse.members import ObservationProfile
from plumehouse.plans.warehouse.model import (
    DATETIME,
    FACT_KEY,
    LOCATION,
    METHOD,
    PARAMETER,
    UNCERTAINTY,
    UNIT,
    Dimension,
    member_key,
)
from plumehouse.schemas import SITE_KEY
from plumehouse.session import run_concurrently
from plumehouse.sources.scratch import materialize_with_metrics

# The columns hashed into the fact key, in hashing order. The instrument is not included.
FACT_IDENTITY = (
    *SITE_KEY,
    "units_of_measure",
    "parameter_code",
    "uncertainty",
    "combined_datetime",
    "method_code",
)

# A reading can match several members in these dimensions, so their keys need a lookup join. The other three have
# exactly one member per value, so their keys are hashed inline.
LOOKUP_DIMENSIONS = (LOCATION, PARAMETER, METHOD)
_HASHED_DIMENSIONS = (UNIT, UNCERTAINTY, DATETIME)

# About twice the number of hours in a year.
_MAX_FREQUENT_VALUES = 2**14


@dataclass(frozen=True)
class KeyLookup:
    """A dimension's materialized members per year, and the lookup table that maps readings to their keys."""

    dimension: Dimension
    members: DataFrame
    keys: DataFrame
    bytes_by_year: dict[int, int]
    """Empty if all years together fit within the broadcast limit."""

    @classmethod
    def measure(cls, dimension: Dimension, census: ObservationProfile) -> KeyLookup:
        """Materialize the members. Rescan them for per-year sizes only if the total exceeds the broadcast limit."""
        members = census.members(dimension).withColumn(
            dimension.key, member_key(dimension)
        )
        # A reading is repeated per tied coordinate pair of its site, and each copy matches all the site's locations.
        repeat_count = (
            coalesce("tied_pairs", lit(1)) if dimension is LOCATION else lit(1)
        )
        columns = ("load_year", *dimension.lookup_on, dimension.key)
        size_expr = total_bytes(members.select(*columns), repeat_count)
        members, (size_bytes,) = materialize_with_metrics(
            members, size_expr, path=f"{census.folder}/{dimension.name}"
        )
        can_broadcast = size_bytes <= broadcast_limit(members)
        bytes_by_year = (
            {}
            if can_broadcast
            else dict(members.groupBy("load_year").agg(size_expr).collect())
        )
        lookup_rows = (
            repeat_rows(members, repeat_count) if dimension is LOCATION else members
        )
        return cls(dimension, members, lookup_rows.select(*columns), bytes_by_year)

    def of_years(self, years: Sequence[int]) -> DataFrame:
        """Return the keys for `years`, with a broadcast hint if they fit within the broadcast limit."""
        size_bytes = sum(self.bytes_by_year.get(year, 0) for year in years)
        return apply_join_hint(
            self.keys.filter(col("load_year").isin(*years)), size_bytes
        )


def build_key_lookups(census: ObservationProfile) -> list[KeyLookup]:
    """Build a key lookup for each dimension in which a reading can match several members."""
    spark = census.descriptions.sparkSession
    return run_concurrently(
        spark,
        (
            partial(KeyLookup.measure, dimension, census)
            for dimension in LOOKUP_DIMENSIONS
        ),
    )


def build_facts(
    observations: DataFrame,
    years: Sequence[int],
    lookups: Iterable[KeyLookup],
    carried: Sequence[str] = ("sample_measurement",),
    census: ObservationProfile | None = None,
) -> DataFrame:
    """Build one fact per observation in `years` and combination of matching dimension members from the same year.

    A null join key matches no member and leaves that foreign key null. Facts are not shuffled as long as the lookups
    can be broadcast.
    """
    facts = observations.select("load_year", *FACT_IDENTITY, *carried)
    if len(years) > 1:
        # The writer needs rows sorted by year, so sort before the keys make them five times as wide.
        # The observed metric stops the optimizer from replacing this sort with its own after the joins.
        facts = facts.sortWithinPartitions("load_year").observe(
            "star_load", count("*").alias("observations")
        )
    for lookup in lookups:
        facts = facts.join(
            lookup.of_years(years), ["load_year", *lookup.dimension.lookup_on], "left"
        )
    if len(years) == 1:
        # A literal partition value lets the writer skip its sort.
        facts = facts.withColumn("load_year", lit(years[0]))
    key_exprs = {
        dimension: when(all_present(*dimension.lookup_on), member_key(dimension))
        for dimension in _HASHED_DIMENSIONS
    }
    facts = with_hashed_keys(facts, key_exprs, years, census)
    return facts.withColumn(FACT_KEY, hash_key(*FACT_IDENTITY, marking=["uncertainty"]))


def with_hashed_keys(
    observations: DataFrame,
    key_exprs: Mapping[Dimension, Column],
    years: Sequence[int],
    census: ObservationProfile | None,
) -> DataFrame:
    """Add hashed keys for the time dimension and the other given dimensions, and cast `combined_datetime` to string.

    Repeatedly hashing the same few values dominates the runtime of a large load. Keys for the most frequent values
    in `census` are therefore precomputed and broadcast, and only the remaining values are hashed per row.
    """
    time_exprs = {
        DATETIME.key: key_exprs[DATETIME],
        "combined_datetime": col("combined_datetime").cast("string"),
    }
    label_exprs = {
        dimension.key: key
        for dimension, key in key_exprs.items()
        if dimension is not DATETIME
    }
    row_count = sum(census.rows_by_year.get(year, 0) for year in years) if census else 0
    if row_count <= rows_per_task(observations.sparkSession):
        return observations.withColumns({**time_exprs, **label_exprs})

    labels = [
        name
        for dimension in key_exprs
        if dimension is not DATETIME
        for name in dimension.identity
    ]
    for counts, join_keys, exprs in (
        (census.instants, DATETIME.identity, time_exprs),
        (census.descriptions, labels, label_exprs),
    ):
        value_counts = (
            counts.filter(col("load_year").isin(*years))
            .groupBy(*join_keys)
            .agg(F.sum("row_count").alias("rows"))
        )
        frequent = value_counts.orderBy(desc("rows"), *join_keys).limit(
            _MAX_FREQUENT_VALUES
        )
        precomputed = frequent.select(
            *join_keys, *(expr.alias(f"_known_{name}") for name, expr in exprs.items())
        )
        observations = (
            join_null_safe(observations, broadcast(precomputed), join_keys, "left")
            .withColumns(
                {name: coalesce(f"_known_{name}", expr) for name, expr in exprs.items()}
            )
            .drop(*(f"_known_{name}" for name in exprs))
        )
    return observations
