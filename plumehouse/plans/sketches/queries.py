"""Entry points that run the approximate queries on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from plumehouse.plans.sketches import coverage, distributions, sample
from plumehouse.sources.dataset import Dataset
from plumehouse.sources.scratch import new_folder


def approx_measurement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate box-plot percentiles per parameter and year, within a small rank error."""
    return distributions.compute_box_plot_stats(Dataset(spark, data_dir).readings())


def approx_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the year-over-year distribution shift per state and parameter."""
    return distributions.compute_distribution_shifts(
        Dataset(spark, data_dir).readings()
    )


def approx_site_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches of the site-hours that have data, then estimate coverage by state and parameter from them."""
    sketch_table = coverage.get_sketch_table(spark, new_folder(spark, "sketches"))
    coverage.write_sketches(sketch_table, Dataset(spark, data_dir).readings())
    return coverage.estimate_coverage(sketch_table)


def stratified_dashboard_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a random sample of up to 100 readings per year, state and parameter, with sampling weights."""
    return sample.draw_stratified_sample(Dataset(spark, data_dir).readings(), seed=seed)
