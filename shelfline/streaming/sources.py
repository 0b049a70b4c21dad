"""Streaming reads of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import timegrain as TG
from ..sources.tables import table_path


def table_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    files: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the files of ``table`` landing in ``folder`` as a stream, with the table's declared schema.

    Without ``files`` the landed table ``<folder>/<table>.parquet`` is streamed,
    whether it is one file or a folder of part files. ``files`` instead
    streams every file in ``folder`` matching that glob (such as
    ``"*.parquet"``). A batch takes all files that have arrived, or the first
    ``max_files_per_trigger`` of them.
    """
    schema = schemas.TABLES[table]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if files is not None:
        return reader.option("pathGlobFilter", files).parquet(folder)
    path = table_path(folder, table)
    # Listing the landed files (no data is read) tells a single file from a folder of parts.
    landed = spark.read.schema(schema).parquet(path).inputFiles()
    if len(landed) == 1 and landed[0].rstrip("/").endswith(f"/{table}.parquet"):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
    return reader.parquet(path)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Kafka source rows (key, value, topic, partition, offset, timestamp) as landed message rows.

    Key and value are decoded as UTF-8 text; the record time is kept as a UTC
    wall-clock timestamp. Works on a streaming or a batch DataFrame.
    """
    return records.select(
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("long").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        TG.utc_wallclock(F.col("timestamp")).alias("msg_time"),
    )


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to comma-separated ``topics`` and return landed message rows.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return from_kafka_records(reader.load())
