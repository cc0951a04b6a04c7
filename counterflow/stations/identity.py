"""Entity resolution for sites across name changes, code changes and counter replacements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    lit,
    nullif,
    posexplode,
)

from counterflow.functions.text import strip_name
from counterflow.operators.components import with_component
from counterflow.operators.joins import lookup_join
from counterflow.workspace import checkpoint_to_shared_storage


def find_site_components(register: DataFrame) -> DataFrame:
    """Assign one connected `component` to entries sharing a counter id, site code or name, directly or transitively.

    Each entry is linked only to the lowest `objectid` with the same value, so a value shared by n entries
    adds n edges rather than one per pair.
    """
    entries = register.select(
        "objectid",
        "station_id",
        _blank_to_null("abkuerzung").alias("code"),
        _blank_to_null("bezeichnung").alias("name"),
    )
    join_keys = ["kind", "value"]
    values = array(col("station_id").cast("string"), "code", "name")
    attributes = entries.select(
        "objectid", posexplode(values).alias(*join_keys)
    ).dropna()
    min_entry_ids = attributes.groupBy(*join_keys).agg(F.min("objectid").alias("b"))
    edges = lookup_join(attributes, min_entry_ids, join_keys).select(
        col("objectid").alias("a"), "b"
    )
    return checkpoint_to_shared_storage(with_component(entries, "objectid", edges))


def build_site_identity_groups(register: DataFrame) -> DataFrame:
    """Return the id (lowest `objectid`) and size of each entry's group from `find_site_components`."""
    members = find_site_components(register)
    groups = members.groupBy("component").agg(
        F.min("objectid").alias("group_id"),
        count("*").alias("n_entries"),
        count_distinct("name").alias("n_names"),
    )
    return lookup_join(members, groups, ["component"]).select(
        "objectid", "station_id", "group_id", "n_entries", "n_names"
    )


def _blank_to_null(column_name: str) -> Column:
    return nullif(strip_name(column_name), lit(""))
