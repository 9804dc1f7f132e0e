"""Remove every stretch of 400 bytes or more that occurs more than once, within a document or across documents.

Repeated stretches are looked for in the groups that :mod:`ledgerline.llm.repeats`
forms.  A group tells its 400-byte strings apart by 64-bit hashes, which follow
from one running hash over all of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerline import tables
from ledgerline.llm.repeats import Sequence, covered, repeated_stretches
from ledgerline.llm.words import running_hash, stretch_hash

WINDOW_BYTES = 400
GRAM_BYTES = 32


def _hashes(data: bytes, length: int) -> np.ndarray:
    """Hashes of all strings of ``length`` bytes."""
    running = running_hash(np.frombuffer(data, np.uint8))
    starts = np.arange(max(0, len(data) - length + 1))
    return stretch_hash(running, starts, starts + length)


def _grams(text: str, length: int) -> np.ndarray:
    return _hashes(text.encode(), length)


def _cut(text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
    data = text.encode()
    at = np.arange(len(data) + 1)
    return data, at[:-1], at[1:]


def _repeated(pieces: list[bytes], docs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Windows whose bytes start anywhere else, too."""
    hashes = np.concatenate([_hashes(piece, WINDOW_BYTES) for piece in pieces])
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    flags = np.zeros(len(hashes), bool)
    flags[order[1:][same]] = True
    flags[order[:-1][same]] = True
    return flags


BYTES = Sequence(WINDOW_BYTES, GRAM_BYTES, _grams, _cut, _repeated)


def remove_repeated_spans(documents: DataFrame) -> DataFrame:
    """Every document without the bytes that a repeated 400-byte string covers.

    Returns ``doc_id``, ``kept`` (binary, as a cut may fall inside a character),
    ``n_bytes``, ``n_removed`` and ``n_spans``.  All occurrences go, the first
    included, and strings are judged on the input.  A null text is empty.
    Columns other than ``doc_id`` and ``text`` may have any name; ``doc_id`` names a document.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, stretches in zip(*batch.columns, strict=True):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                gone = covered(stretches, WINDOW_BYTES, len(data))
                spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                rows.append((doc.as_py(), data[~gone].tobytes(), len(data), int(gone.sum()), spans))
            numbers = [(name, pa.int64()) for name in ("n_bytes", "n_removed", "n_spans")]
            kinds = pa.schema([("doc_id", pa.int64()), ("kept", pa.binary()), *numbers])
            yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, r, strict=True)) for r in rows], kinds)

    found = repeated_stretches(documents, BYTES, across=False)
    return found.mapInArrow(remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def documents_without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes, removed bytes and spans, and a digest of what is left, for every document of ``folder``."""
    left = remove_repeated_spans(tables.table(spark, folder, "documents"))
    return left.selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) as kept_sha256")
