"""Recognise the language of texts with a small convolutional network over their bytes.

The network looks at windows of fixed length.  Filters of several widths slide
over the embedded bytes, the strongest answer of each filter is kept, and a
softmax turns these answers into one probability per language.  It is trained
in numpy on a bounded sample of labelled texts and then applied to every window
of every text; a text's probabilities are the mean over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.workspace import materialize

UNDETERMINED = "und"

# A power of two.
WINDOW = 256
# Filters start at every second byte; their widths are multiples of that step.
STRIDE = 2
WIDTHS = (2, 4, 6)
FILTERS = 24
EMBEDDING = 8

# The training sample: so many texts of each language, and so many windows of each text.
TEXTS_PER_LANGUAGE = 600
WINDOWS_PER_TEXT = 2
EPOCHS = 8

# Windows that go through the network together.
BATCH = 32

LOWEST = np.float32(-1e9)


@dataclass
class LanguageModel:
    """Weights of the network and the languages it tells apart."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    def embedded(self, windows: np.ndarray) -> np.ndarray:
        """The embedded bytes of ``windows``, one row for each position at which filters start."""
        return self.weights["bytes"].take(windows.reshape(-1), 0).reshape(-1, STRIDE * EMBEDDING)

    def filter_answers(self, embedded: np.ndarray, width: int) -> np.ndarray:
        """Answers of the filters of one width: window, position, filter.

        Positions that are ``width`` bytes apart are the rows of one plain matrix
        product, so nothing is copied.  Where a filter would reach past its
        window the answer is the lowest number.
        """
        kernel, steps, n = self.weights[f"filter{width}"], width // STRIDE, len(embedded)
        answers = np.empty((n, FILTERS), np.float32)
        for start in range(steps):
            rows = (n - start) // steps
            answers[start : start + rows * steps : steps] = embedded[start : start + rows * steps].reshape(rows, -1) @ kernel
        answers = answers.reshape(-1, WINDOW // STRIDE, FILTERS)
        answers[:, WINDOW // STRIDE - steps + 1 :] = LOWEST
        return answers

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """One probability per window and language."""
        embedded = self.embedded(windows)
        strongest = np.concatenate([strongest_answers(self.filter_answers(embedded, w)) for w in WIDTHS], 1)
        return softmax(np.maximum(strongest + self.weights["filter_bias"], 0) @ self.weights["output"] + self.weights["output_bias"])


def strongest_answers(answers: np.ndarray) -> np.ndarray:
    """The largest answer over all positions, found by halving them."""
    while (half := answers.shape[1] // 2) >= 1:
        answers = np.maximum(answers[:, :half], answers[:, half:])
    return answers[:, 0]


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = EPOCHS, seed: int = 0) -> LanguageModel:
    """Fit the network to labelled windows by Adam on the cross entropy."""
    random = np.random.default_rng(seed)
    shapes = {"bytes": (256, EMBEDDING), **{f"filter{w}": (w * EMBEDDING, FILTERS) for w in WIDTHS}, "output": (FILTERS * len(WIDTHS), len(languages))}
    weights = {k: random.normal(0, (2 / s[0]) ** 0.5 if k != "bytes" else 0.5, s).astype(np.float32) for k, s in shapes.items()}
    weights |= {"filter_bias": np.zeros(FILTERS * len(WIDTHS), np.float32), "output_bias": np.zeros(len(languages), np.float32)}
    model = LanguageModel(languages, weights)
    mean, square, step = {k: 0.0 for k in weights}, {k: 0.0 for k in weights}, 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for rows in np.array_split(order, max(1, len(order) // 64)):
            step += 1
            for name, slope in _gradients(model, windows[rows], labels[rows]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.999 * square[name] + 0.001 * slope**2
                change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
                weights[name] -= (0.005 * change).astype(np.float32)
    return model


def _gradients(model: LanguageModel, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the cross entropy; only the position with the strongest answer of a filter passes any on."""
    weights, n = model.weights, len(windows)
    places, strongest, embedded = [], [], model.embedded(windows)
    for width in WIDTHS:
        answers = model.filter_answers(embedded, width)
        places.append(answers.argmax(1))
        strongest.append(np.take_along_axis(answers, places[-1][:, None], 1)[:, 0])
    hidden = np.maximum(np.concatenate(strongest, 1) + weights["filter_bias"], 0)
    error = softmax(hidden @ weights["output"] + weights["output_bias"])
    error[np.arange(n), labels] -= 1
    error /= n
    back = (error @ weights["output"].T) * (hidden > 0)
    slopes = {"output": hidden.T @ error, "output_bias": error.sum(0), "filter_bias": back.sum(0), "bytes": np.zeros_like(weights["bytes"])}
    for i, width in enumerate(WIDTHS):
        part = back[:, i * FILTERS : (i + 1) * FILTERS]
        seen = windows[np.arange(n)[:, None, None], places[i][..., None] * STRIDE + np.arange(width)]
        slopes[f"filter{width}"] = np.einsum("nfe,nf->ef", weights["bytes"][seen].reshape(n, FILTERS, -1), part)
        into = part[..., None] * weights[f"filter{width}"].T[None]
        np.add.at(slopes["bytes"], seen, into.reshape(n, FILTERS, width, EMBEDDING))
    return slopes


def cut(data: bytes) -> np.ndarray:
    """All of ``data`` as rows of one window each, the last one filled up with zeros."""
    rows = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def learn(documents: DataFrame, may_learn: Column | None = None) -> LanguageModel:
    """Train on the rows with a language that ``may_learn`` admits (all by default).

    The sample holds at most :data:`TEXTS_PER_LANGUAGE` texts of each language,
    chosen by a hash of the text, with :data:`WINDOWS_PER_TEXT` pieces spread
    over each text.  Equal texts count once, and rows without letters teach nothing.
    """
    usable = F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    usable = usable if may_learn is None else usable & may_learn
    texts = documents.filter(usable).select("lang", F.xxhash64("text").alias("hash"), "text")
    # Hashes are spread evenly, so those below a threshold are about twice as many texts as are wanted of a language.
    share = F.lit(2 * TEXTS_PER_LANGUAGE) / F.approx_count_distinct("hash")
    shares = materialize(texts.groupBy("lang").agg(share.alias("share")), "language-shares")
    step = F.greatest(F.lit(0), F.length("text") - WINDOW) / F.lit(max(1, WINDOWS_PER_TEXT - 1))
    pieces = [F.substring("text", F.floor(step * i).cast("int") + 1, F.lit(WINDOW)) for i in range(WINDOWS_PER_TEXT)]
    chosen = Window.partitionBy("lang").orderBy("hash")
    sample = (
        texts.join(shares, "lang").filter(F.col("hash") / F.lit(2.0**64) + 0.5 <= F.col("share"))
        .groupBy("lang", "hash").agg(F.min(F.array_distinct(F.array(*pieces))).alias("pieces"))
        .withColumn("at", F.row_number().over(chosen)).filter(F.col("at") <= TEXTS_PER_LANGUAGE)
        .collect()
    )
    languages = sorted({row["lang"] for row in sample})
    sample.sort(key=lambda row: (row["lang"], row["at"]))
    labelled = [(cut(piece.encode())[0], languages.index(row["lang"])) for row in sample for piece in row["pieces"]]
    if not labelled:
        return LanguageModel([], {})
    windows, labels = zip(*labelled, strict=True)
    return train(np.stack(windows), np.array(labels), languages)


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the predicted language and its probability.

    Reads every window of every text.  A null text, one without letters, and any
    text when the model knows no language get ``und`` with score 0.  The other
    columns pass through; columns named ``lang_pred`` or ``score`` are replaced.
    """
    kept = documents.drop("lang_pred", "score")
    at = kept.columns.index("text")
    schema = f"{', '.join(f'`{f.name.replace("`", "``")}` {f.dataType.simpleString()}' for f in kept.schema)}, lang_pred string, score double"

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for name, score in _predictions(model, batch.column(at)):
                names.append(name)
                scores.append(score)
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(label, schema)


def keep_recognised(documents: DataFrame, model: LanguageModel, least_score: float) -> DataFrame:
    """The rows of ``documents`` in a language of ``model`` that is at least as likely as ``least_score``.

    Columns other than ``text`` may have any name.
    """
    at = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [name != UNDETERMINED and score >= least_score for name, score in _predictions(model, batch.column(at))]
            yield batch.filter(pa.array(found, pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


def _predictions(model: LanguageModel, texts: pa.Array) -> Iterator[tuple[str, float]]:
    for value in texts:
        text = value.as_py()
        if not text or not model.languages or not has_letter(text):
            yield UNDETERMINED, 0.0
            continue
        data = text.encode()
        windows = cut(data)
        filled = np.full(len(windows), WINDOW)
        filled[-1] = len(data) - WINDOW * (len(windows) - 1)
        total = sum(filled[i : i + BATCH] @ model.probabilities(windows[i : i + BATCH]) for i in range(0, len(windows), BATCH))
        best = int(np.argmax(total))
        yield model.languages[best], min(1.0, float(total[best] / len(data)))


def identify(documents: DataFrame, may_learn: Column | None = None) -> DataFrame:
    """Learn from the labelled rows of ``documents`` and predict the language of all of them."""
    return predict(documents, learn(documents, may_learn))


def held_out_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document of ``folder``; a quarter of them teaches the model nothing."""
    documents = tables.table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn(documents, ~held_out)
    return predict(documents.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
