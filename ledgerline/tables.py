"""The input tables of a data folder: message topics, the relational table, the channel catalogue.

A data folder holds one Parquet table per name, a single file or a folder of
part files: ``transfer_messages`` and
``payment_messages`` (topic dumps in the Kafka envelope), ``dwh_transfers``
(the relational transfer table), ``dwh_topic_transfers`` (the
relational copy of the transfer topic) and ``payment_channels`` (the channel
catalogue).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.topics import Topic
from ledgerline.sources.warehouse import RelationalTable
from ledgerline.workspace import is_directory

TRANSFER_TOPIC = "fund-transfers"
PAYMENT_TOPIC = "card-payments"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def _topic(spark: SparkSession, folder: str, table_name: str, topic_name: str) -> Topic:
    """A topic dump as a file topic: its own folder of part files, or one file of ``folder``."""
    path = table_path(folder, table_name)
    if is_directory(spark, path):
        return Topic(topic_name, path=path)
    return Topic(topic_name, path=folder.rstrip("/"), files=f"{table_name}.parquet")


def transfer_topic(spark: SparkSession, folder: str) -> Topic:
    """The transfer topic dump of ``folder`` as a file topic."""
    return _topic(spark, folder, "transfer_messages", TRANSFER_TOPIC)


def payment_topic(spark: SparkSession, folder: str) -> Topic:
    """The card-payment topic dump of ``folder`` as a file topic."""
    return _topic(spark, folder, "payment_messages", PAYMENT_TOPIC)


def warehouse_table(folder: str) -> RelationalTable:
    """The relational transfer table of ``folder``."""
    return RelationalTable("dwh_transfers", path=table_path(folder, "dwh_transfers"))


def topic_copy_table(folder: str) -> RelationalTable:
    """The relational table of ``folder`` that is loaded from the transfer topic."""
    return RelationalTable("dwh_topic_transfers", path=table_path(folder, "dwh_topic_transfers"))


def channel_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The payment-channel catalogue of ``folder``."""
    return table(spark, folder, "payment_channels")
