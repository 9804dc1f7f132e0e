"""How stored results are replaced, and how the migration reads its table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.plans import jobs
from ledgerline.sources.documents import DocumentStore
from ledgerline.sources.warehouse import RelationalTable


def test_failed_write_keeps_the_earlier_result(spark, scratch):
    store = DocumentStore(scratch)
    store.replace(spark.range(3), "numbers")
    with pytest.raises(Exception, match="made to fail"):
        store.replace(spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), "numbers")
    assert store.read(spark, "numbers").count() == 3


def test_many_batches_leave_two_versions_and_a_replay_changes_nothing(spark, scratch):
    store = DocumentStore(scratch)
    for batch in range(6):
        store.replace_by_key(spark.createDataFrame([(batch % 2, batch)], "k int, v int"), "latest", ["k"], batch)
    store.replace_by_key(spark.createDataFrame([(1, 5)], "k int, v int"), "latest", ["k"], 5)
    assert sorted(map(tuple, store.read(spark, "latest").collect())) == [(0, 4), (1, 5)]
    assert len(os.listdir(f"{scratch}/latest")) == 2


def test_migration_reads_the_parts_asked_for(spark, scratch, monkeypatch):
    asked = []
    row = spark.createDataFrame([("p",) * len(schemas.WAREHOUSE_COLUMNS)], schemas.WAREHOUSE)

    def read_parts(reader, url, name, predicates, properties):
        asked.extend(predicates)
        return row

    monkeypatch.setattr(DataFrameReader, "jdbc", read_parts)
    parts = ["pid < 'm'", "pid >= 'm' or pid is null"]
    table = RelationalTable("transfers", jdbc_url="jdbc:none", split={"predicates": parts})
    jobs.warehouse_migration(spark, table, DocumentStore(scratch))
    assert asked == parts
