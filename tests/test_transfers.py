import pandas as pd
from pyspark.sql.functions import col, pandas_udf, rpad

from counterflow.sinks.files import BATCH_BYTES, execute_transfers


def test_execute_transfers_limits_arrow_batch_bytes(spark):
    @pandas_udf("bigint")
    def get_batch_bytes(contents: pd.Series) -> pd.Series:
        return pd.Series([sum(map(len, contents))] * len(contents))

    file_bytes = 2**18
    content = rpad(col("id").cast("string"), file_bytes, "x").cast("binary")
    batch_sizes = execute_transfers(
        spark.range(40, numPartitions=1).select(get_batch_bytes(content))
    ).collect()
    assert len(batch_sizes) == 40 and max(batch_sizes)[0] <= BATCH_BYTES + file_bytes
