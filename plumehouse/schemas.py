"""Input table schemas, and the codes and keys shared by all jobs."""

from collections.abc import Mapping

Columns = Mapping[str, str]
"""Mapping of column names to Spark SQL types, in table order."""

# Header names and types of the raw CSV fields, in file order. Both feeds use this schema.
RAW_COLUMNS: Columns = {
    "State Code": "int",
    "County Code": "int",
    "Site Num": "bigint",
    "Parameter Code": "int",
    "POC": "string",
    "Latitude": "float",
    "Longitude": "float",
    "Datum": "string",
    "Parameter Name": "string",
    "Date Local": "string",
    "Time Local": "string",
    "Date GMT": "date",
    "Time GMT": "timestamp_ntz",
    "Sample Measurement": "float",
    "Units of Measure": "string",
    "MDL": "string",
    "Uncertainty": "string",
    "Qualifier": "string",
    "Method Type": "string",
    "Method Code": "string",
    "Method Name": "string",
    "State Name": "string",
    "County Name": "string",
    "Date of Last Change": "string",
}


def column_name(header: str) -> str:
    """Convert a CSV header to the snake_case column name used in the typed feeds."""
    return header.lower().replace(" ", "_")


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


READING_COLUMNS: Columns = {
    column_name(header): sql_type for header, sql_type in RAW_COLUMNS.items()
}
REVISION_COLUMNS: Columns = {
    "revision_id": "bigint",
    "feed": "string",
    **READING_COLUMNS,
}
LINE_COLUMNS: Columns = {
    "file_path": "string",
    "line_no": "bigint",
    "line_text": "string",
}
UNIT_COLUMNS: Columns = {
    "units_of_measure": "string",
    "base_unit": "string",
    "shift": "double",
    "factor": "double",
}
LIMIT_COLUMNS: Columns = {
    "parameter_code": "int",
    "units_of_measure": "string",
    "hourly_limit": "float",
}
BAND_COLUMNS: Columns = {
    "parameter_code": "int",
    "units_of_measure": "string",
    "value_low": "float",
    "value_high": "float",
    "index_low": "int",
    "index_high": "int",
    "category": "string",
}


def get_feed_column_types(*names: str) -> Columns:
    """Map the given column names to their types in the typed feeds."""
    return {name: READING_COLUMNS[name] for name in names}


GASES = "gases"
MET = "met"
FEEDS = (GASES, MET)

SITE_KEY = ("state_code", "county_code", "site_num")
"""Composite key that identifies a monitoring site."""

INSTRUMENT_KEY = (*SITE_KEY, "parameter_code", "poc")
"""Identifies one instrument measuring a parameter at a site."""

MONITOR_KEY = (*INSTRUMENT_KEY, "units_of_measure")
"""Identifies a combination of instrument and unit of measure."""

READING_KEY = ("feed", *INSTRUMENT_KEY, "combined_datetime")
"""Natural key shared by all versions of a reading."""

COORDINATE_COLUMNS = ("latitude", "longitude")
PLACE_NAME_COLUMNS = ("state_name", "county_name")

# Parameter codes of the monitoring network.
CARBON_MONOXIDE = 51010
SULFUR_DIOXIDE = 51020
NITROGEN_DIOXIDE = 51030
OZONE = 51040
WIND_SPEED = 71010
WIND_DIRECTION = 71020
TEMPERATURE = 71030
HUMIDITY = 71040
DEW_POINT = 71050
PRESSURE = 71060

# `qualifier` values that network staff use to flag readings.
SUSPECT_FLAG = "SU"
MAINTENANCE_FLAG = "MT"
EVENT_FLAG = "EV"
