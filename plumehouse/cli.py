"""Command-line interface with one subcommand per job, for use from a scheduler or a shell.

Each subcommand is a function below. Its parameters map to CLI options, which are defined once in `OPTIONS`.
"""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from plumehouse.errors import InputError, IntegrityError
from plumehouse.plans.ingest.export import export_in_time_order
from plumehouse.plans.ingest.typed_feeds import (
    ingest_raw_files,
    write_by_year_and_state,
)
from plumehouse.plans.ingest.validation import (
    require_declared_headers,
    validate_and_quarantine_lines,
)
from plumehouse.plans.readings import of_years
from plumehouse.plans.revisions.current import CurrentReadings, year_with_late_rows
from plumehouse.plans.warehouse import (
    audits,
    continuous,
    history,
    publishing,
    serving,
    strict_load,
    yearly_load,
)
from plumehouse.plans.warehouse.end_to_end import build_all_layers
from plumehouse.plans.warehouse.lineage import write_lineage_links
from plumehouse.plans.warehouse.mart_changes import refresh_year as refresh_mart_year
from plumehouse.plans.warehouse.marts import (
    catch_up,
    refresh_marts,
    refresh_metrics_by_state,
    refresh_summary,
)
from plumehouse.plans.warehouse.model import Marts, Warehouse, set_up
from plumehouse.plans.warehouse.rebuild import rebuild, get_rebuild_warehouse
from plumehouse.queries import QUERIES
from plumehouse.session import build_session
from plumehouse.sources.dataset import Dataset
from plumehouse.sources.line_archive import read_raw_lines
from plumehouse.sources.scratch import scratch_scope
from plumehouse.streaming.job import await_all
from plumehouse.streaming.raw_files import start_ingest
from plumehouse.streaming.registry import STREAM_JOBS

OPTIONS = {
    "raw": {
        "metavar": "DIR",
        "help": "folder of raw CSV files, laid out as YEAR/gases and YEAR/met",
    },
    "data": {
        "metavar": "DIR",
        "help": "folder of input tables, such as one that `ingest` has written",
    },
    "out": {"metavar": "DIR", "help": "folder to write to"},
    "warehouse": {"metavar": "DIR", "help": "folder of the star schema"},
    "marts": {"metavar": "DIR", "help": "folder of the marts"},
    "schema": {
        "metavar": "NAME",
        "help": "also list the star schema under this name in the catalog",
    },
    "marts_schema": {
        "metavar": "NAME",
        "help": "also list the marts under this name in the catalog",
    },
    "rebuilt": {
        "metavar": "DIR",
        "help": "folder of the star schema that `rebuild-all` has written",
    },
    "rebuilt_schema": {
        "metavar": "NAME",
        "help": "list the rebuilt star schema under this name in the catalog",
    },
    "state": {
        "metavar": "NAME",
        "help": "the state's name, spelt exactly as in the feeds",
    },
    "dashboard": {"choices": serving.DASHBOARDS, "help": "the dashboard"},
    "lineage": {
        "action": "store_true",
        "help": "also store which raw files reach which partitions of the wide mart",
    },
    "year": {"type": int, "help": "the GMT year"},
    "years": {
        "type": int,
        "nargs": "+",
        "metavar": "YEAR",
        "help": "only these GMT years (default: all)",
    },
    "years_per_step": {
        "type": int,
        "metavar": "N",
        "help": "years to finish at a time; 0 for all at once",
    },
    "full": {
        "action": "store_true",
        "help": "replace all years, whether or not they have changed",
    },
    "strict": {
        "action": "store_true",
        "help": "the warehouse was filled by `load-strict`",
    },
    "interval": {
        "help": "keep running and look this often, as in '5 minutes' (default: catch up and end)"
    },
    "job": {"choices": STREAM_JOBS, "help": "the streaming job"},
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "the query; `list` shows them all",
    },
}


def check_raw(spark: SparkSession, raw: str, out: str) -> None:
    """Parse all raw lines into typed rows, quarantine invalid lines, and fail on a header mismatch."""
    lines = read_raw_lines(spark, raw)
    print(
        "quarantined lines:",
        validate_and_quarantine_lines(lines, out).quarantine.read().count(),
    )
    require_declared_headers(lines)


def ingest(spark: SparkSession, raw: str, out: str) -> None:
    """Ingest all raw files, overwriting both typed feeds."""
    ingest_raw_files(spark, raw, out)


def store_by_state(spark: SparkSession, data: str, out: str) -> None:
    """Write a copy of both typed feeds, partitioned by year and state."""
    write_by_year_and_state(Dataset(spark, data), out)


def export(spark: SparkSession, data: str, out: str) -> None:
    """Export all readings with row numbers, globally sorted by time."""
    export_in_time_order(Dataset(spark, data).readings(), out)


def setup(
    spark: SparkSession,
    warehouse: str,
    marts: str,
    schema: str | None = None,
    marts_schema: str | None = None,
) -> None:
    """Create missing tables and truncate the fact table. Dimensions are preserved."""
    set_up(Warehouse(spark, warehouse, schema), Marts(spark, marts, marts_schema))


def load_year(
    spark: SparkSession, data: str, warehouse: str, year: int, schema: str | None = None
) -> None:
    """Merge one year's dimension members and append its facts."""
    yearly_load.load_year(
        Warehouse(spark, warehouse, schema), Dataset(spark, data).readings(), year
    )


def restate_year(
    spark: SparkSession, data: str, warehouse: str, year: int, schema: str | None = None
) -> None:
    """Reload a year with its late-arriving readings, overwriting its facts."""
    readings = year_with_late_rows(Dataset(spark, data), year)
    yearly_load.restate_year(Warehouse(spark, warehouse, schema), readings, year)


def backfill(
    spark: SparkSession,
    data: str,
    warehouse: str,
    years: Sequence[int] | None = None,
    years_per_step: int = 1,
    schema: str | None = None,
) -> None:
    """Load all pending years in order. Safe to rerun after a failure."""
    target = Warehouse(spark, warehouse, schema)
    readings = Dataset(spark, data).readings()
    print(
        "loaded years:", *yearly_load.backfill(target, readings, years, years_per_step)
    )


def load_strict(
    spark: SparkSession,
    data: str,
    warehouse: str,
    years: Sequence[int] | None = None,
    schema: str | None = None,
) -> None:
    """Load or reload years with one fact per reading and validated keys."""
    target = strict_load.strict_warehouse(spark, warehouse, schema)
    readings = Dataset(spark, data).readings()
    strict_load.load_years(target, readings, years)


def rebuild_all(
    spark: SparkSession, data: str, warehouse: str, schema: str | None = None
) -> None:
    """Rebuild the entire star schema with generated integer surrogate keys."""
    rebuild(Dataset(spark, data).readings(), warehouse, schema)


def update_history(
    spark: SparkSession, data: str, warehouse: str, years: Sequence[int] | None = None
) -> None:
    """Merge years, including late-arriving ones, into the versioned location dimension."""
    history.update_history(
        history.get_history_table(spark, warehouse),
        of_years(Dataset(spark, data).readings(), years),
    )


def refresh(
    spark: SparkSession,
    warehouse: str,
    marts: str,
    full: bool = False,
    strict: bool = False,
    marts_schema: str | None = None,
) -> None:
    """Update both marts with the years loaded since the last refresh."""
    source = (
        strict_load.strict_warehouse(spark, warehouse)
        if strict
        else Warehouse(spark, warehouse)
    )
    target = Marts(spark, marts, marts_schema)
    if full:
        refresh_marts(source, target)
    else:
        print("refreshed years:", *catch_up(source, target))


def refresh_year(
    spark: SparkSession, warehouse: str, marts: str, year: int, out: str | None = None
) -> None:
    """Overwrite one year of the wide mart and report the changes per partition."""
    _write_or_show(
        refresh_mart_year(Warehouse(spark, warehouse), Marts(spark, marts), year), out
    )


def summarise(spark: SparkSession, warehouse: str, marts: str) -> None:
    """Materialize the gold summary for the dashboards. Subsequent `refresh` runs keep it up to date."""
    refresh_summary(Warehouse(spark, warehouse), Marts(spark, marts))


def serve(
    spark: SparkSession, marts: str, dashboard: str, out: str | None = None
) -> None:
    """Serve a dashboard from the gold summary."""
    _write_or_show(serving.serve_dashboard(Marts(spark, marts), dashboard), out)


def keep_by_state(spark: SparkSession, warehouse: str, marts: str) -> None:
    """Materialize a copy of the wide mart by state. Subsequent `refresh` runs keep it up to date."""
    refresh_metrics_by_state(Warehouse(spark, warehouse), Marts(spark, marts))


def extract_state(
    spark: SparkSession, marts: str, state: str, out: str | None = None
) -> None:
    """Extract all rows for one state from the by-state copy of the wide mart."""
    _write_or_show(serving.get_state_extract(Marts(spark, marts), state), out)


def publish(
    spark: SparkSession,
    warehouse: str,
    schema: str,
    rebuilt: str,
    rebuilt_schema: str,
    marts: str,
    marts_schema: str,
) -> None:
    """Register the yearly star schema, the rebuilt star schema and both marts in the catalog."""
    star_schemas = Warehouse(spark, warehouse, schema), get_rebuild_warehouse(
        spark, rebuilt, rebuilt_schema
    )
    publishing.publish([*star_schemas, Marts(spark, marts, marts_schema)])


def check_keys(spark: SparkSession, warehouse: str) -> None:
    """Validate the star schema's primary and foreign keys, failing on any violation."""
    star_schema = Warehouse(spark, warehouse)
    star_schema.require_stored()
    audits.require_valid_keys(star_schema, star_schema.fact.read())


def build_all(
    spark: SparkSession,
    raw: str,
    out: str,
    years_per_step: int = 1,
    lineage: bool = False,
) -> None:
    """Build every layer, from raw files to marts."""
    layers = build_all_layers(spark, raw, out, years_per_step)
    if lineage:
        write_lineage_links(layers)


def merge_revisions(spark: SparkSession, data: str, out: str) -> None:
    """Merge revisions into the current readings table, initializing it from the feeds on the first run."""
    source = Dataset(spark, data)
    current = CurrentReadings(spark, out)
    if current.table.read().isEmpty():
        current.store(source.readings())
    current.merge(source.revisions())


def follow_raw(
    spark: SparkSession, raw: str, out: str, interval: str | None = None
) -> None:
    """Stream new raw files into the typed feeds, appending each exactly once."""
    await_all(start_ingest(spark, raw, out, interval))


def follow(
    spark: SparkSession, job: str, data: str, out: str, interval: str | None = None
) -> None:
    """Run a streaming job to update its tables from the typed feeds."""
    STREAM_JOBS[job](Dataset(spark, data), out).start(interval).awaitTermination()


def compact(spark: SparkSession, warehouse: str) -> None:
    """Compact the small files written by the star-load streaming job. Stop that job first."""
    star_schema = continuous.get_continuous_warehouse(spark, warehouse)
    star_schema.require_stored()
    continuous.compact(star_schema)


def query(spark: SparkSession, name: str, data: str, out: str | None = None) -> None:
    """Run a named query, and write its result as Parquet to a new directory or show its first rows."""
    _write_or_show(QUERIES[name](spark, data), out)


COMMANDS = (
    check_raw,
    ingest,
    store_by_state,
    export,
    setup,
    load_year,
    restate_year,
    backfill,
    load_strict,
    rebuild_all,
    update_history,
    refresh,
    refresh_year,
    summarise,
    serve,
    keep_by_state,
    extract_state,
    publish,
    check_keys,
    build_all,
    merge_revisions,
    follow_raw,
    follow,
    compact,
    query,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status. Its scratch tables are cleaned up on exit."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    local_cores = options.pop("local")
    if command is None:
        for name, query_fn in QUERIES.items():
            print(f"{name:34}{_docstring_summary(query_fn)}")
        return 0
    spark = SparkSession.getActiveSession() or build_session(local_cores)
    try:
        with scratch_scope(spark):
            command(spark, **options)
    except (InputError, IntegrityError) as error:
        print(f"plumehouse: {error}", file=sys.stderr)
        return 1
    return 0


def _write_or_show(df: DataFrame, out: str | None) -> None:
    if out:
        df.write.parquet(out)
    else:
        df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "plumehouse", description="A warehouse of hourly air-quality readings on Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, not on a cluster",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=_docstring_summary(command),
            description=_docstring_summary(command),
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{_to_kebab_case(name)}", **kwargs, **OPTIONS[name]
            )
    return parser


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
