"""Import the publisher's raw files into a data folder that the built-in analyses can run on."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from counterflow.operators.ordering import latest_per_key
from counterflow.sinks.notices import warn_about
from counterflow.sources.csv_files import CsvFiles
from counterflow.sources.loading import load_with_row_numbers
from counterflow.sources.register_files import read_register_files
from counterflow.sources.tables import SOURCE_COLUMN_MAPPING, REGISTER_TYPES, SCHEMAS


def import_tables(
    register_files: CsvFiles,
    requests: DataFrame,
    manifest: DataFrame,
    data_dir: str,
    recorded: DataFrame | None = None,
) -> None:
    """Write the readings of all sources, the register, the requests and the manifest as new tables.

    Register entries are deduplicated by `objectid`, keeping the last occurrence. Entries with a null key
    are reported and dropped. Fails if a target table already exists.
    """
    column_renames = {
        internal: source.lower() for source, internal in SOURCE_COLUMN_MAPPING.items()
    }
    readings = load_with_row_numbers(manifest, recorded, data_dir).withColumnRenamed(
        "source_name", "file_name"
    )
    tables = {
        "counter_readings": readings.withColumnsRenamed(column_renames),
        "counter_register": _deduplicate_register_entries(register_files, data_dir),
        "station_requests": requests,
        "source_manifest": manifest,
    }
    for name, df in tables.items():
        df.select(*StructType.fromDDL(SCHEMAS[name]).names).write.parquet(
            f"{data_dir}/{name}.parquet"
        )


def _deduplicate_register_entries(files: CsvFiles, folder: str) -> DataFrame:
    entries = read_register_files(files, folder).withColumn(
        "origin", struct(files.key, "line_no")
    )
    has_key = col("objectid").isNotNull()
    warn_about(
        entries.filter(~has_key).select("origin.*"),
        "Register entry without objectid",
        folder,
    )
    value_columns = [name for name in REGISTER_TYPES if name != "objectid"]
    return latest_per_key(
        entries.filter(has_key), ["objectid"], "origin", value_columns
    )
