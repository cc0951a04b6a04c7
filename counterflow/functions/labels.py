"""Display labels and file names for the counters in a report."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, format_string

DEFAULT_PREFIX = "plots"
PAGE_TITLE = "Bike Counts – All Stations"

# Format string for each index column; %s is the counter id.
LABEL_FORMATS = {
    "label": "Station %s",
    "chart_title": "Bike Counts – Station %s",
    "description": "Bike counts for station %s",
    "file_name": "station_%s.png",
}


def station_labels(station_id: Column | str, prefix: Column) -> dict[str, Column]:
    """Return a counter's labels and its chart's object key as expressions keyed by column name."""
    labels = {
        name: format_string(template, station_id)
        for name, template in LABEL_FORMATS.items()
    }
    return {**labels, "object_key": concat_ws("/", prefix, labels["file_name"])}
