"""Message topics: bounded and streaming reads, start offsets by append time, publishing.

A :class:`Topic` is either a Kafka topic (``bootstrap_servers`` set) or a folder
of Parquet files holding the Kafka envelope columns, which stands in for a
broker where none runs.  Both give the same envelope schema, so every decoder
and report works on either.

Start offsets chosen by append time are per topic partition.  For Kafka the
source resolves them itself (``startingTimestamp``).  For the file stand-in
they are one aggregate row per topic partition, joined back as a broadcast
once their row count is checked.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.workspace import materialize, path_exists


@dataclass(frozen=True)
class Topic:
    """A message topic: a Kafka topic, or a folder of envelope Parquet files.

    ``files`` optionally narrows the folder to the file names matching a glob.
    """

    name: str
    path: str | None = None
    bootstrap_servers: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    files: str | None = None

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None

    def _files(self, reader):
        reader = reader.schema(schemas.ENVELOPE)
        return reader.option("pathGlobFilter", self.files) if self.files else reader

    def _kafka(self, reader):
        reader = reader.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
        return reader.option("subscribe", self.name).options(**self.options)


def _millis(moment: dt.datetime) -> int:
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return int(moment.timestamp() * 1000)


def read_topic(
    spark: SparkSession,
    topic: Topic,
    starting_offsets: str = "earliest",
    since: dt.datetime | None = None,
) -> DataFrame:
    """Every message of ``topic`` from the start offsets to the current end, as envelope rows.

    ``starting_offsets`` is ``"earliest"``; a bounded read cannot start at
    ``"latest"``.  With ``since``, each partition starts at its first message
    appended at or after that moment, and partitions without one give nothing.
    """
    if starting_offsets != "earliest":
        raise ValueError("a bounded topic read starts at 'earliest' or at a time given by 'since'")
    if topic.is_kafka:
        reader = topic._kafka(spark.read).option("endingOffsets", "latest")
        if since is None:
            return reader.option("startingOffsets", "earliest").load()
        return (
            reader.option("startingTimestamp", str(_millis(since)))
            .option("startingOffsetsByTimestampStrategy", "latest")
            .load()
        )
    messages = topic._files(spark.read).parquet(topic.path)
    return messages if since is None else from_append_time(messages, since)


def from_append_time(messages: DataFrame, since: dt.datetime) -> DataFrame:
    """Messages from each partition's first offset appended at or after ``since``.

    Every later message of the partition is kept, whatever its own timestamp.
    """
    moment = since if since.tzinfo else since.replace(tzinfo=dt.timezone.utc)
    starts = (
        messages.where(F.col("timestamp") >= F.lit(moment))
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("_start"))
    )
    starts = materialize(starts)
    return (
        messages.join(starts, ["topic", "partition"])
        .where(F.col("offset") >= F.col("_start"))
        .drop("_start")
    )


def end_offsets(messages: DataFrame) -> DataFrame:
    """The next offset of every topic partition: one row per ``(topic, partition)``."""
    return messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def read_topic_stream(
    spark: SparkSession,
    topic: Topic,
    starting_offsets: str = "earliest",
    start_offsets_path: str | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """``topic`` as an unbounded stream of envelope rows.

    ``starting_offsets`` is ``"earliest"`` or ``"latest"`` and applies on the
    first start only; a restart continues from the query's checkpoint.  For the
    file stand-in, ``"latest"`` records each partition's end offset in
    ``start_offsets_path`` on the first start and reuses that record later;
    partitions created afterwards are read from their beginning, as Kafka does.

    ``max_offsets_per_trigger`` (Kafka) and ``max_files_per_trigger`` (files)
    bound each micro-batch, so a stream that starts on a large backlog works
    through it in batches of that size, ``availableNow`` included.
    """
    if topic.is_kafka:
        reader = topic._kafka(spark.readStream).option("startingOffsets", starting_offsets)
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load()
    reader = topic._files(spark.readStream)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(topic.path)
    if starting_offsets == "earliest":
        return stream
    if starting_offsets != "latest" or not start_offsets_path:
        raise ValueError("a file topic starts at 'earliest', or at 'latest' with start_offsets_path")
    starts = _recorded_start_offsets(spark, topic, start_offsets_path)
    joined = stream.join(starts, ["topic", "partition"], "left")
    return joined.where(F.col("offset") >= F.coalesce(F.col("end_offset"), F.lit(0))).drop("end_offset")


def _recorded_start_offsets(spark: SparkSession, topic: Topic, path: str) -> DataFrame:
    """End offsets seen when the stream first started, written once and read back after."""
    if not path_exists(spark, path):
        current = end_offsets(topic._files(spark.read).parquet(topic.path))
        current.coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def publish(records: DataFrame, topic: Topic, partitions: int | None = None) -> None:
    """Append one keyless message per row of ``records`` (a binary ``value`` column) to ``topic``.

    On the file stand-in each Spark partition of ``records`` becomes one topic
    partition, so publishing needs no shuffle; ``partitions`` spreads the rows
    round-robin over that many topic partitions instead.  Offsets continue after
    each partition's current end.
    """
    values = records.select(F.lit(None).cast("binary").alias("key"), F.col("value"))
    if topic.is_kafka:
        (
            values.write.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("topic", topic.name)
            .options(**topic.options)
            .save()
        )
        return
    if partitions:
        values = values.repartition(partitions)
    part = F.spark_partition_id()
    row_in_part = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    staged = values.select(
        "key",
        "value",
        F.lit(topic.name).alias("topic"),
        part.alias("partition"),
        row_in_part.alias("_row"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    spark = spark_of(records)
    base = F.lit(0).cast("long")
    if path_exists(spark, topic.path):
        existing = topic._files(spark.read).parquet(topic.path)
        ends = end_offsets(existing.where(F.col("topic") == topic.name))
        ends = materialize(ends.drop("topic"))
        staged = staged.join(ends, "partition", "left")
        base = F.coalesce(F.col("end_offset"), base)
    out = staged.select(
        "key", "value", "topic", "partition", (base + F.col("_row")).alias("offset"), "timestamp", "timestampType"
    )
    out.write.mode("append").parquet(topic.path)


def spark_of(frame: DataFrame) -> SparkSession:
    """The session a DataFrame belongs to."""
    return frame.sparkSession
