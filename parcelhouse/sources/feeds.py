"""Schemas, readers and writers for the parcel network's raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_BYTES = 64 << 30

SCHEMAS = {
    "bronze_revenue": """
        shipment_id string, customer_id string, service_id string, origin_pos_id string, dest_pos_id string,
        revenue_amount decimal(18,2), weight_kg double, created_at timestamp_ntz, partition_ym string,
        ingested_at timestamp_ntz""",
    "bronze_delivery": """
        shipment_id string, delivery_pos_id string, service_id string, delivery_fee decimal(18,2),
        delivered_at timestamp_ntz, partition_ym string, ingested_at timestamp_ntz""",
    "bronze_customers": "customer_id string, customer_name string, customer_type string, extract_date date",
    "bronze_services": "service_id string, service_name string, service_group string",
    "bronze_pos_locations": "pos_id string, pos_name string, province string, region string",
    "service_sla": "service_id string, service_category string, max_delivery_hours int, penalty_rate double",
    "customer_cdc": """
        customer_id string, customer_name string, address string, credit_limit double,
        cdc_timestamp timestamp_ntz, cdc_op string, cdc_scn bigint, ingested_at timestamp_ntz""",
    "cdc_messages": "event_id bigint, raw_payload string",
    "profile_messages": "kafka_offset bigint, ingest_timestamp timestamp_ntz, raw_payload string",
    "customer_change_feed": """
        customer_id string, customer_name string, tier string, city string, credit_limit double,
        created_at timestamp_ntz, _change_type string, _commit_version bigint,
        _commit_timestamp timestamp_ntz""",
    "order_feed": """
        order_id string, customer_id string, order_amount double, order_status string,
        order_timestamp timestamp_ntz, _ingested_at timestamp_ntz, currency string, country_code string,
        email string, shipping_fee double, pos_code string""",
    "build_run_results": "file_path string, document string",
}
SCHEMAS["partner_change_feed"] = SCHEMAS["customer_change_feed"]

_CATALOG_PREFIX = "catalog:"


def catalog_source(database: str) -> str:
    """Return a source that batch jobs accept instead of a path, to read feeds from same-named tables in ``database``."""
    return _CATALOG_PREFIX + database


def feed_path(folder: str, name: str) -> str:
    """Return the feed's path, ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a feed with its declared schema to avoid a schema inference job."""
    if folder.startswith(_CATALOG_PREFIX):
        return spark.table(f"{folder.removeprefix(_CATALOG_PREFIX)}.{name}").to(
            StructType.fromDDL(SCHEMAS[name])
        )
    return spark.read.schema(SCHEMAS[name]).parquet(feed_path(folder, name))


def append_feed(rows: DataFrame, folder: str, name: str) -> None:
    """Append rows to a feed as new files, as a producer or backfill would."""
    rows.write.mode("append").parquet(feed_path(folder, name))


def stream_feed(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a feed's files as a stream, processing any backlog in micro-batches of about ``batch_bytes``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # Spark can stream from a directory or glob but not a single file, so pass the name as a glob pattern.
    return reader.parquet(feed_path(folder, f"{{{name}}}"))
