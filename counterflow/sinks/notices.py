"""Report skipped input to the operator without failing the job."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct, to_json

from counterflow.workspace import new_run_folder

MAX_LOGGED_ROWS = 20

log = logging.getLogger("counterflow")


def warn_about(df: DataFrame, topic: str, output_dir: str | None = None) -> None:
    """Append all rows to `<output_dir>/notices` as JSON Lines with `topic` and a timestamp, and log the first few.

    `output_dir` is the job's output directory. If omitted, a new run directory is used and its path is logged.
    """
    sample_rows = (
        df.select(to_json(struct("*")).alias("notice"))
        .orderBy("notice")
        .limit(MAX_LOGGED_ROWS)
        .collect()
    )
    if not sample_rows:
        return
    path = f"{output_dir or new_run_folder(df.sparkSession, 'reading')}/notices"
    noticed_at = lit(datetime.now(timezone.utc).isoformat()).alias("noticed_at")
    df.select(lit(topic).alias("topic"), noticed_at, "*").write.mode("append").json(
        path
    )
    for (notice,) in sample_rows:
        log.warning("%s: %s", topic, notice)
    log.warning("%s: the whole list is in %s", topic, path)
