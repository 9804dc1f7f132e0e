"""Remove passages of 13 or more words that an earlier document has, too.

Repeated passages are the deep internal nodes of the suffix tree over all words:
suffixes below one node of depth 13 begin with the same 13 words.  The tree is
never built whole.  Suffixes are split by an anchor among their first words into
groups that fit one task, and each task builds its subtree down to the depth that
matters by doubling the length of the prefixes it can tell apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerline import tables
from ledgerline.llm.repeats import Sequence, covered, repeated_stretches
from ledgerline.llm.words import running_hash, scramble, stretch_hash, word_bounds, word_hashes

WINDOW_WORDS = 13
GRAM_WORDS = 5


def _grams(text: str, length: int) -> np.ndarray:
    words = word_hashes(text)
    size = max(0, len(words) - length + 1)
    grams = np.zeros(size, np.uint64)
    for i in range(length):
        grams = scramble(grams + words[i : i + size])
    return grams


def _cut(text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
    data = text.encode()
    return data, *word_bounds(np.frombuffer(data, np.uint8))


def subtree_nodes(words: np.ndarray, depth: int) -> np.ndarray:
    """For every suffix of ``words`` the node of the suffix tree at ``depth``: suffixes of one node share that many words.

    Nodes of depth a and b at a distance of a words give those of depth a + b.
    Suffixes shorter than ``depth`` end early and have no node: -1.
    """
    nodes = np.unique(words, return_inverse=True)[1].astype(np.int64)
    reached = 1
    while reached < depth:
        step = min(reached, depth - reached)
        pairs = nodes[: len(nodes) - step] * (len(words) + 1) + nodes[step:]
        nodes = np.unique(pairs, return_inverse=True)[1].astype(np.int64)
        reached += step
    return np.concatenate([nodes, np.full(len(words) - len(nodes), -1)])


def _repeated(pieces: list[bytes], docs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Windows whose words also start in a document with a smaller id."""
    joined = np.frombuffer(b" ".join(pieces), np.uint8)
    words = stretch_hash(running_hash(joined), *word_bounds(joined))
    sizes = counts + WINDOW_WORDS - 1
    owner = np.repeat(np.arange(len(counts)), sizes)
    nodes = subtree_nodes(words, WINDOW_WORDS)
    # Only the first suffixes of a piece start a window; later ones would run into the next piece.
    starts = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < np.repeat(counts, sizes)
    nodes, owners = nodes[starts], docs[owner[starts]]
    earliest = np.full(nodes.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, nodes, owners)
    return owners > earliest[nodes]


WORDS = Sequence(WINDOW_WORDS, GRAM_WORDS, _grams, _cut, _repeated)


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Every document without the words of passages that start in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``text`` (the kept words joined by one space),
    ``n_words`` and ``n_removed``.  Passages are judged on the input, not on what is left.
    A null text has no words.  Columns other than ``doc_id`` and ``text`` may have any name; ``doc_id`` names a document.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, stretches in zip(*batch.columns, strict=True):
                data, starts, ends = _cut(text.as_py())
                gone = covered(stretches, WINDOW_WORDS, len(starts))
                kept = b" ".join(data[a:b] for a, b in zip(starts[~gone].tolist(), ends[~gone].tolist(), strict=True))
                rows.append((doc.as_py(), kept.decode(), len(starts), int(gone.sum())))
            kinds = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])
            yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, r, strict=True)) for r in rows], kinds)

    found = repeated_stretches(documents, WORDS, across=True)
    return found.mapInArrow(remove, "doc_id long, text string, n_words long, n_removed long")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words, removed words and a digest of what is left, for every document of ``folder``."""
    left = remove_repeated_passages(tables.table(spark, folder, "documents"))
    return left.selectExpr("doc_id", "n_words", "n_removed", "sha2(text, 256) as kept_sha256")
