"""Streaming sources: the message stream and the landing folder of JSON-lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.events import RECORD_SCHEMA

LANDED_SCHEMA = "file_name string, line_no int, line string"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def folder_table(spark: SparkSession, path: str, schema: str, kind: str = "parquet") -> DataFrame:
    """The files that jobs have written below a folder so far; a folder that does not exist yet is an empty table."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)
    return spark.read.schema(schema).format(kind).load(path)


def table_stream(spark: SparkSession, folder: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``folder``: the files of a ``<name>.parquet`` folder as they arrive,
    or a single ``<name>.parquet`` file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def record_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Raw records with the declared record schema, from Parquet files of ``cdc_messages``."""
    return table_stream(spark, folder, "cdc_messages", RECORD_SCHEMA, max_files)


def kafka_record_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """Raw records from a Kafka topic; a restart resumes from the checkpoint, the first start at ``starting_offsets``.

    Needs the Spark Kafka connector on the classpath.  ``msg_id`` is derived from the
    record's partition and offset, which identify it uniquely within the topic.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
        F.col("topic"), F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("ingest_ts"))


def landed_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Lines of landed JSON-lines files, one row per (file, line)."""
    return table_stream(spark, folder, "landed_lines", LANDED_SCHEMA, max_files)


def text_file_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Lines of JSON-lines files as they land in a folder, with file name and line number.

    Each file is read whole by one task (``wholetext``), so line numbers are exact.
    """
    files = spark.readStream.option("wholetext", "true").text(landing).select(
        F.input_file_name().alias("file_name"), F.col("value"))
    lines = files.select("file_name", F.posexplode(F.split("value", "\\n")).alias("pos", "line"))
    return lines.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
