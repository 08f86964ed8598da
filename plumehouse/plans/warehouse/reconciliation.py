"""Row count reconciliation: where rows are dropped or fan out in the yearly load and the marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from plumehouse.functions.values import all_present, round_float
from plumehouse.operators.joins import join_null_safe, join_skew_aware
from plumehouse.plans.warehouse.members import (
    describe,
    extract_members,
    get_place_name_variants,
)
from plumehouse.plans.warehouse.model import LOCATION, METHOD, PARAMETER
from plumehouse.plans.warehouse.observations import (
    COORDINATE_DECIMALS,
    select_modal_coordinates,
)
from plumehouse.schemas import COORDINATE_COLUMNS, SITE_KEY
from plumehouse.sources.scratch import materialize


def reconcile_load(readings: DataFrame) -> DataFrame:
    """Reconcile source rows with facts for each year, giving the row count after cleansing and after each lookup.

    Join fan-out factors are applied to pre-aggregated row counts, so no facts have to be built.
    """
    rounded = readings.withColumns(
        {name: round_float(name, COORDINATE_DECIMALS) for name in COORDINATE_COLUMNS}
    )
    source_counts = materialize(
        describe(
            rounded.withColumnRenamed("extracted_year", "load_year"),
            LOCATION,
            PARAMETER,
            METHOD,
        )
    )
    is_valid = all_present("state_code", "load_year")
    valid_counts = source_counts.filter(is_valid)

    lookups = {
        "tied_pairs": (LOCATION, select_modal_coordinates(valid_counts)),
        "spellings": (LOCATION, get_place_name_variants(valid_counts)),
        "parameters": (PARAMETER, extract_members(valid_counts, PARAMETER)),
        "methods": (METHOD, extract_members(valid_counts, METHOD)),
    }
    fanout = source_counts
    for name, (dimension, lookup) in lookups.items():
        join_keys = ["load_year", *dimension.lookup_on]
        fanout = join_skew_aware(
            fanout,
            lookup.groupBy(join_keys).agg(count("*").alias(name)),
            join_keys,
            "left",
        )

    rows_kept = when(is_valid, col("row_count")).otherwise(0)
    after_coordinates = rows_kept * col("tied_pairs")
    after_location = after_coordinates * col("tied_pairs") * col("spellings")
    after_parameter = after_location * col("parameters")
    return (
        fanout.fillna(1, list(lookups))
        .groupBy(col("load_year").alias("extracted_year"))
        .agg(
            F.sum("row_count").alias("rows_read"),
            F.sum(rows_kept).alias("rows_kept"),
            F.sum(after_coordinates).alias("after_coordinates"),
            F.sum(after_location).alias("after_location"),
            F.sum(after_parameter).alias("after_parameter"),
            F.sum(after_parameter * col("methods")).alias("fact_rows"),
        )
    )


def count_mart_outcomes(readings: DataFrame) -> DataFrame:
    """Count readings per year, parameter and outcome: either `shown` in the wide mart or an exclusion reason.

    The first matching reason is reported: `no_state`, `no_date`, `no_time`, `no_site`, `no_parameter`, or
    `renamed_parameter` if none of the code's names in that year match those of its first year.
    """
    code_year_keys = ["parameter_code", "extracted_year"]
    required_columns = {
        "no_state": ["state_code"],
        "no_date": ["date_gmt"],
        "no_time": ["time_gmt"],
        "no_site": SITE_KEY,
        "no_parameter": ["parameter_code"],
    }
    exclusion_reason = coalesce(
        *(
            when(~all_present(*columns), reason)
            for reason, columns in required_columns.items()
        )
    )
    counts = materialize(
        readings.groupBy(
            *code_year_keys, "parameter_name", exclusion_reason.alias("lack")
        ).count()
    )

    loaded = counts.filter(isnull("lack") | ~col("lack").isin("no_state", "no_date"))
    first_years = loaded.groupBy("parameter_code").agg(
        F.min("extracted_year").alias("extracted_year")
    )
    stored_parameters = loaded.join(first_years, code_year_keys, "left_semi")
    matched_code_years = (
        join_null_safe(loaded, stored_parameters, PARAMETER.identity, "left_semi")
        .select(*code_year_keys)
        .distinct()
    )
    outcome = coalesce("lack", "if_complete", lit("renamed_parameter"))
    return (
        counts.join(
            matched_code_years.withColumn("if_complete", lit("shown")),
            code_year_keys,
            "left",
        )
        .groupBy("extracted_year", *PARAMETER.identity, outcome.alias("outcome"))
        .agg(F.sum("count").alias("readings"))
    )
