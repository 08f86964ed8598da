"""Time-ordered export of all readings for replay by downstream systems."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from plumehouse.functions.clock import gmt_timestamp
from plumehouse.functions.values import all_present
from plumehouse.operators.numbering import add_row_numbers
from plumehouse.schemas import MONITOR_KEY
from plumehouse.sources.tables import Table

EXPORT_ORDER = ("combined_datetime", *MONITOR_KEY, "sample_measurement")


def export_in_time_order(readings: DataFrame, out_dir: str) -> Table:
    """Write the readings that have a state code, sorted and numbered by time, monitor and value (nulls last).

    Reading the files in filename order yields consecutive `row_no` values starting at 1.
    """
    export_df = (
        readings.filter(all_present("state_code"))
        .withColumn("combined_datetime", gmt_timestamp())
        .select(*EXPORT_ORDER)
    )
    numbered_df = add_row_numbers(
        export_df, [asc_nulls_last(name) for name in EXPORT_ORDER], "row_no"
    )
    export_table = Table.like(numbered_df, f"{out_dir}/readings_in_time_order")
    export_table.overwrite(numbered_df)
    return export_table
