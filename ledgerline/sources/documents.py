"""Result collections in a document store: replaced whole, or document by document by key.

A :class:`DocumentStore` writes through a Spark data source.  With
``format="mongodb"`` and the connector's options it targets MongoDB; with a
file format such as ``parquet`` it keeps one folder per collection under
``location``, which is what runs where no document database is reachable.

On files, every write makes a new version of the collection in a folder of its
own, and readers take the newest complete one.  A write that fails half way
therefore leaves the earlier result as it was.  Of the versions that a store
object wrote, it keeps the last two, so that a reader who has just begun can
finish; versions from other runs are never touched.

Replacing by key writes the newest earlier version minus the keys in the batch,
plus the batch.  A version is named by its batch id, so a replayed batch starts
from the same version as before and changes nothing.  Because every version
holds the whole collection, the file store suits collections of modest size
(per bank, per week and bank); a large keyed collection belongs in the
document database, where only the changed documents are written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerline.workspace import finished_outputs, remove_folder, short_lived_shuffles

KEPT_VERSIONS = 2


@dataclass(frozen=True)
class DocumentStore:
    """Named result collections behind a Spark data source."""

    location: str | None = None
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    _written: dict[str, list[str]] = field(default_factory=dict, init=False, repr=False, compare=False)

    @property
    def is_files(self) -> bool:
        return self.format != "mongodb"

    def _path(self, collection: str) -> str:
        return f"{self.location.rstrip('/')}/{collection}"

    def _versions(self, spark: SparkSession, collection: str) -> list[tuple[int, str]]:
        """Number and folder of every complete version, oldest first."""
        path = self._path(collection)
        return sorted((int(name.split("-")[1]), f"{path}/{name}") for name in finished_outputs(spark, path, "version-"))

    def _write_version(self, frame: DataFrame, collection: str, number: int) -> None:
        folder = f"{self._path(collection)}/version-{number}-{uuid.uuid4().hex}"
        with short_lived_shuffles(frame.sparkSession):
            frame.write.format(self.format).options(**self.options).save(folder)
        written = self._written.setdefault(collection, [])
        written.append(folder)
        while len(written) > KEPT_VERSIONS:
            remove_folder(frame.sparkSession, written.pop(0))

    def replace(self, frame: DataFrame, collection: str) -> None:
        """Replace ``collection`` whole with the rows of ``frame``."""
        if self.is_files:
            versions = self._versions(frame.sparkSession, collection)
            self._write_version(frame, collection, versions[-1][0] + 1 if versions else 0)
        else:
            writer = frame.write.mode("overwrite").format(self.format).options(**self.options)
            writer.option("collection", collection).save()

    def read(self, spark: SparkSession, collection: str) -> DataFrame:
        """The current documents of ``collection``."""
        reader = spark.read.format(self.format).options(**self.options)
        if not self.is_files:
            return reader.option("collection", collection).load()
        versions = self._versions(spark, collection)
        if not versions:
            raise FileNotFoundError(f"nothing is stored in {self._path(collection)}")
        return reader.load(versions[-1][1])

    def replace_by_key(self, frame: DataFrame, collection: str, key: Sequence[str], batch_id: int) -> None:
        """Replace the documents of ``collection`` whose ``key`` occurs in ``frame``; add the new ones."""
        if not self.is_files:
            (
                frame.write.mode("append")
                .format(self.format)
                .options(**self.options)
                .option("collection", collection)
                .option("operationType", "replace")
                .option("idFieldList", ",".join(key))
                .option("upsertDocument", "true")
                .save()
            )
            return

        def merged(previous: DataFrame | None) -> DataFrame:
            if previous is None:
                return frame
            same_key = reduce(lambda a, b: a & b, [previous[k].eqNullSafe(frame[k]) for k in key])
            return previous.join(frame, same_key, "left_anti").unionByName(frame)

        self.advance(frame.sparkSession, collection, batch_id, merged)

    def advance(
        self, spark: SparkSession, collection: str, batch_id: int, change: Callable[[DataFrame | None], DataFrame]
    ) -> None:
        """Write the version of ``batch_id`` from the one before it (None at first); for collections on files."""
        earlier = [folder for number, folder in self._versions(spark, collection) if number < batch_id]
        previous = spark.read.format(self.format).options(**self.options).load(earlier[-1]) if earlier else None
        self._write_version(change(previous), collection, batch_id)
