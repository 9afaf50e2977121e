"""Quality scores from compression.

Two zstandard dictionaries are built, one from good and one from bad labelled
texts. A text that resembles the good ones compresses better with the good
dictionary. The difference of both sizes, divided by their sum, goes through a
logistic curve fitted on labelled texts and becomes a score from 0 to 1. Texts
that repeat themselves compress well with either dictionary and differ little,
so the curve also sees how far a text can be compressed at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.labelled import training_rows

# Texts are compressed in pieces of this many bytes, so that the dictionary matters to the end of long ones.
PIECE = 256
DICTIONARY = 1 << 16


def pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    return [data[at : at + PIECE] for at in range(0, len(data), PIECE)]


@dataclass(frozen=True)
class CompressionClassifier:
    good: bytes
    bad: bytes
    weights: np.ndarray  # of the size difference, of the compression, and the intercept

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        dictionaries = map(zstandard.ZstdCompressionDict, (self.good, self.bad))
        return [zstandard.ZstdCompressor(level=3, dict_data=d, write_content_size=False) for d in dictionaries]

    def score(self, sizes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(sizes @ self.weights[:-1] + self.weights[-1], -30, 30)))


def compressed_sizes(text: str | None, compressors: list[zstandard.ZstdCompressor]) -> tuple[float, float]:
    """How a text compresses: the difference between the dictionaries, and both together.

    The difference lies between -1 and 1 and is higher if the first dictionary
    does better. The other is the logarithm of the compressed share. Both are 0 for an empty text.
    """
    parts = pieces(text)
    if not parts:
        return 0.0, 0.0
    first, second = (sum(len(c.compress(part)) for part in parts) for c in compressors)
    return (second - first) / (first + second), float(np.log((first + second) / (2 * sum(map(len, parts)))))


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary: frequent strings and how often characters occur.

    A dictionary much smaller than its samples generalises best. Samples too
    few or too alike to train on are used as they are.
    """
    samples = [part for text in texts for part in pieces(text)]
    size = min(DICTIONARY, sum(map(len, samples)) // 4)
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-DICTIONARY:] or bytes(8)


def fit(texts: list[str], good: list[int]) -> CompressionClassifier:
    """Build both dictionaries from half of the texts and fit the curve on the other half."""
    labels = np.array(good, float)
    learn = [i for i in range(len(texts)) if i % 2 == 0]
    dictionaries = [_dictionary([texts[i] for i in learn if labels[i] == wanted]) for wanted in (1, 0)]
    compressors = CompressionClassifier(*dictionaries, np.zeros(3)).compressors()
    rest = [i for i in range(len(texts)) if i % 2] or learn
    sizes = np.array([compressed_sizes(texts[i], compressors) for i in rest]).reshape(-1, 2)
    return CompressionClassifier(*dictionaries, logistic_weights(sizes, labels[rest]))


def logistic_weights(inputs: np.ndarray, labels: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of the columns and an intercept of the logistic curve through labelled rows, by damped Newton steps."""
    if not len(inputs):
        return np.zeros(inputs.shape[1] + 1)
    scale = np.where(inputs.std(0) > 0, inputs.std(0), 1.0)
    rows = np.column_stack([inputs / scale, np.ones(len(inputs))])
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        gradient = rows.T @ (labels - p) - 0.01 * weights
        curvature = (rows * (p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(len(weights))
        step = np.linalg.solve(curvature, gradient)
        weights += step / max(1.0, np.abs(step).max())
    return weights / np.append(scale, 1.0)


def logistic_curve(x: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve through labelled values."""
    slope, intercept = logistic_weights(x.reshape(-1, 1), labels)
    return float(slope), float(intercept)


def quality_scores(
    docs: DataFrame, labels: DataFrame, most_training_rows: int = 6000,
    id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
) -> DataFrame:
    """(id, score double) for every row: near 1 for texts like the good ones.

    Fits on at most ``most_training_rows`` labelled texts. Whole texts are
    compressed, piece by piece. NULL and empty texts get the score of a text that
    both dictionaries compress alike. Without labels every score is one half.
    """
    rows = training_rows(docs, labels, label_column, most_training_rows, id_column=id_column, text_column=text_column)
    model = fit([row["text"] for row in rows], [row["label"] for row in rows])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            sizes = np.array([compressed_sizes(text.as_py(), compressors) for text in batch.column(1)]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(sizes))], names=["id", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        run, f"id {kind}, score double").withColumnRenamed("id", id_column)
