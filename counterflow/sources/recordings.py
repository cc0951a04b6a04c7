"""Select which recorded response to replay for each URL in a run.

Every download job accepts such a selection as `recorded` and uses it instead of the network, to reprocess
previously served data. The selection uses only ids, so it does not shuffle the response bodies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from counterflow.operators.joins import lookup_join
from counterflow.operators.ordering import top_n_per_group
from counterflow.workspace import staged


def is_http_success() -> Column:
    """Return whether `http_status` indicates success, or null if there was no response."""
    return col("http_status") < 400


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each URL, regardless of status."""
    return _select_latest_responses(responses, responses)


def get_latest_successful_responses(responses: DataFrame) -> DataFrame:
    """Return the latest successful response for each URL."""
    return get_latest_responses(responses.filter(is_http_success()))


def get_nth_responses(responses: DataFrame, n: int) -> DataFrame:
    """Return the `n`-th response for each URL, or the latest if it has fewer than `n`."""
    return _select_latest_responses(
        responses, top_n_per_group(responses, n, "answer_no", ["response_id"], ["url"])
    )


def _select_latest_responses(responses: DataFrame, candidates: DataFrame) -> DataFrame:
    latest_ids = (
        candidates.groupBy("url")
        .agg(F.max("response_id").alias("response_id"))
        .drop("url")
    )
    return lookup_join(responses, staged(latest_ids), ["response_id"], "left_semi")
