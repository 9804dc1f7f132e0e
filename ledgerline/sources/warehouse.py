"""The relational transfer table and its CSV exports.

A :class:`RelationalTable` is a JDBC table when ``jdbc_url`` is set, otherwise
a table of Parquet files at ``path`` or, without a path, a table in Spark's
own catalogue.  JDBC reads are split on
a numeric or date column when one is given, so a large table is not pulled
through a single connection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV options shared by export and load: UTF-8, a header line, quotes escaped by
# doubling, and white space kept as it is (Spark trims it on write by default).
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class RelationalTable:
    """A relational table: over JDBC, as Parquet files at ``path``, or in Spark's catalogue."""

    name: str
    jdbc_url: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    path: str | None = None
    # How jobs split a JDBC read: keyword arguments of :meth:`read`, such as ``predicates``.
    split: dict[str, object] = field(default_factory=dict)

    def read(
        self,
        spark: SparkSession,
        partition_column: str | None = None,
        lower_bound: str | int | None = None,
        upper_bound: str | int | None = None,
        num_partitions: int | None = None,
        predicates: Sequence[str] | None = None,
        fetch_size: int = 10_000,
    ) -> DataFrame:
        """The whole table, read in parallel when the source allows it.

        A JDBC read is split on ``partition_column`` between the bounds, or into
        one partition per SQL predicate in ``predicates``.  The predicates suit
        tables with text columns only, such as a hash of the transfer id modulo
        the partition count; together they must cover every row exactly once.
        """
        if self.jdbc_url is None:
            return spark.read.parquet(self.path) if self.path else spark.table(self.name)
        properties = {"fetchsize": str(fetch_size), **self.properties}
        if predicates:
            return spark.read.jdbc(self.jdbc_url, self.name, predicates=list(predicates), properties=properties)
        reader = (
            spark.read.format("jdbc")
            .option("url", self.jdbc_url)
            .option("dbtable", self.name)
            .options(**properties)
        )
        if partition_column:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(lower_bound))
                .option("upperBound", str(upper_bound))
                .option("numPartitions", str(num_partitions or 8))
            )
        return reader.load()

    def replace(self, frame: DataFrame, text_columns: Sequence[str] = (), text_type: str = "TEXT") -> None:
        """Replace the table's contents with ``frame``.

        Over JDBC, ``text_columns`` are created with ``text_type`` (the database's
        unbounded text type) instead of Spark's default bounded one.
        """
        if self.jdbc_url is None:
            writer = frame.write.mode("overwrite").format("parquet")
            if self.path:
                writer.save(self.path)
            else:
                writer.saveAsTable(self.name)
            return
        writer = (
            frame.write.mode("overwrite")
            .format("jdbc")
            .option("url", self.jdbc_url)
            .option("dbtable", self.name)
            .options(**self.properties)
        )
        if text_columns:
            writer = writer.option("createTableColumnTypes", ", ".join(f"{c} {text_type}" for c in text_columns))
        writer.save()


def export_csv(frame: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Write ``columns`` of ``frame`` as one UTF-8 CSV folder with a header, replacing earlier output."""
    frame.select(*columns).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV folder written by :func:`export_csv`, read with a header and a fixed schema.

    Values may span lines, so each file is read whole by one task; an export
    from Spark has one file per writing task, which keeps the read parallel.
    """
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
