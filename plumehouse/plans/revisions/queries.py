"""Entry points that run the revision jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumehouse.operators.joins import union_all
from plumehouse.plans.revisions import triage
from plumehouse.plans.revisions.monthly_summary import MonthlySummary
from plumehouse.plans.warehouse.model import LOCATION, Marts, Warehouse
from plumehouse.plans.warehouse.yearly_load import backfill, restate_year
from plumehouse.sources.dataset import Dataset
from plumehouse.sources.scratch import materialize, new_folder


def revision_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrections, withdrawals, resends, stale revisions and new readings per feed and year."""
    dataset = Dataset(spark, data_dir)
    return triage.count_by_kind(dataset.revisions(), dataset.readings())


def monthly_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the feeds by month, refresh the summary with the revisions, and return the groups that changed."""
    dataset = Dataset(spark, data_dir)
    summary = MonthlySummary(spark, new_folder(spark, "summaries"))
    summary.build(dataset.readings())
    return summary.refresh(dataset.readings(), dataset.revisions())
