"""Streaming ingestion of the request feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct

from hopledger.business import PAYLOAD_KINDS, REQUEST_KINDS
from hopledger.functions.logic import first_matching_condition
from hopledger.functions.typed_input import parse_json_object
from hopledger.sources.releases import resolve_output_folder
from hopledger.sources.tables import Source, open_tables
from hopledger.streaming.runtime import StreamJob, stream_table


def build_request_intake_job(requests: DataFrame, folder: str) -> StreamJob:
    """Build a job that writes deduplicated requests to `requests/route=ROUTE`. Its result is the stored requests."""
    spark = requests.sparkSession
    path = f"{folder}/requests"
    kind = col("kind")
    quarantine_reason = first_matching_condition(
        unknown_kind=~kind.isin(*REQUEST_KINDS),
        bad_payload=kind.isin(*PAYLOAD_KINDS) & parse_json_object("payload").isNull(),
    )
    routed = requests.dropDuplicates(["seq"]).withColumn(
        "route", coalesce(quarantine_reason, kind)
    )
    writer = (
        routed.writeStream.format("parquet").partitionBy("route").option("path", path)
    )
    return StreamJob(
        spark, folder, writer, lambda: spark.read.schema(routed.schema).parquet(path)
    )


def stream_request_intake(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Ingest the request feed, deduplicate it by `seq`, and write it partitioned by request kind.

    Invalid requests are quarantined in the 'unknown_kind' and 'bad_payload' routes instead. Returns a summary of
    the stored requests per route and business day.
    """
    requests = stream_table(open_tables(spark, source), "request_log")
    ingested = build_request_intake_job(
        requests, resolve_output_folder(spark, output_dir)
    ).catch_up()
    return ingested.groupBy("route", "request_date").agg(
        count("*").alias("request_count"),
        count_distinct("call_id").alias("call_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
