"""Registry of the streaming jobs that read typed tables, keyed by name."""

from plumehouse.streaming.alerts import ExceedanceAlerts
from plumehouse.streaming.job import StreamJob
from plumehouse.streaming.location_counts import LocationCounts
from plumehouse.streaming.monitor_status import MonitorStatus
from plumehouse.streaming.ozone_temperature import OzoneTemperaturePairs
from plumehouse.streaming.revisions import RevisionUpsert
from plumehouse.streaming.sliding_means import SlidingMeans
from plumehouse.streaming.star_load import StarLoad

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "star-load": StarLoad,
    "location-counts": LocationCounts,
    "revisions": RevisionUpsert,
    "sliding-means": SlidingMeans,
    "alerts": ExceedanceAlerts,
    "ozone-temperature": OzoneTemperaturePairs,
    "monitor-status": MonitorStatus,
}
