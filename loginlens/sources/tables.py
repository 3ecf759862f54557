"""Access to the raw input tables.

Each raw table is Parquet at ``{tables_dir}/{name}.parquet`` (a file or a
directory of files, possibly partitioned by day).  Reading through
``spark.read.parquet`` keeps column pruning and predicate pushdown: the jobs
filter on the day, event family and component first, so only the needed row
groups and columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of the server event log, used when loading raw files so a
# file with a drifted schema fails instead of silently changing types.
AUTH_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("evnt_key", T.LongType()),
        T.StructField("evnt_dt", T.DateType()),
        T.StructField("evnt_ts_epoch", T.LongType()),
        T.StructField("evnt_ts_msecs", T.IntegerType()),
        T.StructField("biz_evnt_key", T.IntegerType()),
        *[
            T.StructField(c, T.StringType())
            for c in (
                "component sub_comp sessn_id context_id visitor_id correlation_id cust_id encr_cust_id "
                "state_name transition_name eligibility_reason int_error_code int_error_desc ext_error_code "
                "ext_error_desc api_name biz_api_name api_response_code geo_cntry buyer_ip ip_addr site_chnl "
                "is_bot_y_n payload"
            ).split()
        ],
        T.StructField("ingest_ts", T.TimestampNTZType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read raw table ``name`` from ``tables_dir``."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))
