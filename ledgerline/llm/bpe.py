"""Exact byte-pair encoding by backtracking, and decoding from an offset table.

Byte-pair encoding joins the pair of lowest rank first, over and over.  The
same tokens come out of one pass from left to right: take the longest token that
starts at the current position and may follow the token before it, and step
back when none may.  Two tokens may stand side by side exactly when merging
their joined text gives those two tokens again; a table keeps the answer for
every pair met.  An Aho-Corasick automaton finds the tokens of a word in one
scan, so the time grows linearly with the text.

Supported are tokenizer files in the ``tokenizers`` JSON format that put text
in lower case, drop white space and mark word ends with a suffix.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from ledgerline import tables

# The characters with the Unicode property White_Space.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

RARE = re.compile("[\U00010000-\U0010ffff]")

NEWER_LOWER_CASE = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Words whose tokens a worker remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 500_000


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(free)) for b in range(256)]


def character_ranges(last: int) -> dict[str, str]:
    """Letters (``L``), numbers (``N``) and characters that Python does not know yet (``Cn``) up to ``last``, as ranges for a pattern."""
    members: dict[str, list[list[int]]] = {"L": [], "N": [], "Cn": []}
    for code in range(last + 1):
        category = unicodedata.category(chr(code))
        ranges = members.get(category if category == "Cn" else category[0])
        if ranges and ranges[-1][1] == code - 1:
            ranges[-1][1] = code
        elif ranges is not None:
            ranges.append([code, code])
    return {name: "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in ranges) for name, ranges in members.items()}


def plain_patterns(pattern: str, last: int) -> tuple[re.Pattern, re.Pattern]:
    """``pattern`` for the standard library, its classes written out up to ``last``, and a pattern for characters unknown to Python.

    Sets that end within the first 65,536 characters are looked up in a table, larger ones range by range.
    """
    ranges = character_ranges(last)
    for name in ("L", "N"):
        pattern = pattern.replace(rf"\p{{{name}}}", ranges[name])
    return re.compile(pattern.replace(r"\s", WHITE_SPACE)), re.compile(f"[{ranges['Cn']}]")


class BytePairCodec:
    """Encodes texts to token ids and decodes ids to text."""

    def __init__(self, definition: dict) -> None:
        model = definition["model"]
        self.end = model["end_of_word_suffix"]
        self.vocabulary: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        splits = [p for p in definition["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        pattern = splits[0]["pattern"]["Regex"]
        self.common = plain_patterns(pattern, 0xFFFF)
        self.all = plain_patterns(pattern, sys.maxunicode)
        self.newer_splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self.specials = re.compile("(" + "|".join(re.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")")
        self.alphabet = byte_alphabet()
        self.matcher = ahocorasick.Automaton()
        for token, number in self.vocabulary.items():
            # The suffix becomes one character, so that lengths count text positions.
            plain = token.removesuffix(self.end)
            self.matcher.add_word(plain + ("\n" if plain != token else ""), (len(plain) + (plain != token), number))
        self.matcher.make_automaton()
        self.lengths = {number: length for length, number in self.matcher.values()}
        self.shorter: dict[int, tuple[int, int] | None] = {}
        self.parts = {a + b: (a, b) for a, b in merges}
        self.edges: tuple[dict[int, list], dict[int, list]] = ({}, {})
        self.compatible: dict[tuple[int, int], bool] = {}
        self.names = {**{i: t for t, i in self.vocabulary.items()}, **{i: t for t, i in self.special.items()}}
        texts = [(self.names.get(i, "") + " ").encode() for i in range(max(self.names) + 1)]
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        self.buffer = np.frombuffer(b"".join(texts), np.uint8)
        self.words: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[str, float]]:
        """What lies at one edge of a token while it is built, each with the rank of the merge that uses it up."""
        known = self.edges[side].get(token)
        if known is None:
            symbol, used_up, known = self.names[token], float("inf"), []
            while True:
                known.append((symbol, used_up))
                if symbol not in self.parts:
                    break
                used_up = self.ranks[self.parts[symbol]]
                symbol = self.parts[symbol][side]
            self.edges[side][token] = known
        return known

    def may_follow(self, before: int, token: int) -> bool:
        """Whether merging the text of both tokens gives just these two.

        It does not if some merge across their border comes before the merges
        that would use up its two sides.  Of two merges of one rank the left one
        comes first.
        """
        known = self.compatible.get((before, token))
        if known is None:
            rank_of, left, right = self.ranks.get, self._edge(before, 1), self._edge(token, 0)
            known = self.compatible[before, token] = not any(
                (rank := rank_of((x, y))) is not None and rank < x_used_up and rank <= y_used_up
                for x, x_used_up in left
                for y, y_used_up in right
            )
        return known

    def _next_shorter(self, token: int) -> tuple[int, int] | None:
        """Length and id of the longest token that begins this one; None when there is none."""
        if token not in self.shorter:
            text = self.names[token].removesuffix(self.end)
            size = len(text) - (text == self.names[token])
            while size and text[:size] not in self.vocabulary:
                size -= 1
            self.shorter[token] = (size, self.vocabulary[text[:size]]) if size else None
        return self.shorter[token]

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word."""
        text = "".join(map(self.alphabet.__getitem__, word.encode("utf-8"))) + "\n"
        size = len(text)
        longest: list[tuple[int, int] | None] = [None] * size
        for last, match in self.matcher.iter(text):
            longest[last + 1 - match[0]] = match  # longer tokens end, and come, later
        ids: list[int] = []
        position, dead = 0, {size - 1}  # the word's end belongs to its last token
        match = longest[0]
        while True:
            while match:
                length, token = match
                if position + length not in dead and (not ids or self.may_follow(ids[-1], token)):
                    break
                match = self._next_shorter(token)
            if match:
                ids.append(token)
                position += length
                if position == size:
                    return ids
                match = longest[position]
            else:
                dead.add(position)
                match = self.lengths[ids[-1]], ids.pop()
                position -= match[0]

    def _packed(self, word: str) -> bytes:
        if len(self.words) >= REMEMBERED_WORDS:
            self.words.clear()
        packed = self.words[word] = np.array(self.encode_word(word), np.uint32).tobytes()
        return packed

    def _split(self, text: str) -> list[str]:
        """The words of ``text`` in lower case."""
        if text.isascii():
            return self.common[0].findall(text.lower())
        pieces, unknown = self.all if RARE.search(text) else self.common
        if unknown.search(text):
            # Python's tables lack these characters; those of the tokenizers library are newer.
            return [word for word, _ in self.newer_splitter.pre_tokenize_str(NEWER_LOWER_CASE.normalize_str(text))]
        # A capital sigma has one small form here, wherever it stands in a word.
        return pieces.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; special tokens written in it become their ids."""
        packed = []
        for part in self.specials.split(text) if "<" in text else [text]:
            if part in self.special:
                packed.append(np.uint32(self.special[part]).tobytes())
            elif part:
                known = self.words.get
                packed.extend([known(word) or self._packed(word) for word in self._split(part)])
        return np.frombuffer(b"".join(packed), np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' texts joined by one space, as UTF-8: one gather from the buffer of all tokens."""
        if not len(ids):
            return b""
        starts = self.offsets[ids]
        lengths = self.offsets[ids + 1] - starts
        ends = np.cumsum(lengths)
        return self.buffer[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])].tobytes()[:-1]


_loaded: dict[str, BytePairCodec] = {}


def load_codec(name: str) -> BytePairCodec:
    """The codec of a file that Spark sent to every executor; a worker keeps it for its next tasks."""
    if name not in _loaded:
        with open(SparkFiles.get(name), encoding="utf-8") as file:
            _loaded[name] = BytePairCodec(json.load(file))
    return _loaded[name]


def encode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids and decoded text of every document: ``doc_id``, ``ids``, ``decoded``.

    ``vocabulary`` is the path of a tokenizer file, which Spark hands to every
    executor.  Reads ``doc_id`` and ``text``; other columns may have any name.
    One row per input row, repeated rows included; a null or empty text has no
    ids and decodes to an empty text.
    """
    name = _send(documents.sparkSession, vocabulary)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(name)
        for batch in batches:
            ids = [codec.encode(text.as_py()) for text in batch.column(1)]
            columns = [
                batch.column(0),
                pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32())),
                pa.array([codec.decode(i).decode() for i in ids], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    return _columns(documents).mapInArrow(convert, "doc_id long, ids array<int>, decoded string")


def digest(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and of the decoded text.

    The same work as :func:`encode` where only a fingerprint is wanted, to
    compare two runs or two tokenizers: the ids stay in the worker.
    """
    name = _send(documents.sparkSession, vocabulary)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(name)
        numbers = [str(i) for i in range(len(codec.offsets))]
        for batch in batches:
            found: dict[str, list] = {"doc_id": [], "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = codec.encode(text.as_py())
                found["doc_id"].append(doc_id.as_py())
                found["n_tokens"].append(len(ids))
                found["ids_sha256"].append(hashlib.sha256(" ".join(map(numbers.__getitem__, ids.tolist())).encode()).hexdigest())
                found["decoded_sha256"].append(hashlib.sha256(codec.decode(ids)).hexdigest())
            kinds = [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
            yield pa.RecordBatch.from_pydict(found, pa.schema(kinds))

    return _columns(documents).mapInArrow(convert, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _send(spark: SparkSession, vocabulary: str) -> str:
    spark.sparkContext.addFile(vocabulary)
    return os.path.basename(vocabulary)


def _columns(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents of ``folder``, by the vocabulary in ``TOKENIZER_DIR``."""
    return digest(tables.table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
