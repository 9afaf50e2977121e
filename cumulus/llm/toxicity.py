"""Toxicity scores from a small convolutional network over whole texts.

Words become vectors through hashed embeddings of the word and its first
letters, so compounds of a known stem are close to it. Filters one, two and
three words wide slide over the text, each keeps its strongest response, and a
logistic layer turns the responses into a score. Embeddings start from how often
a feature occurs in toxic and in other texts; gradient steps in numpy refine all weights.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.labelled import training_rows
from cumulus.llm.quality_classifier import logistic_curve

WORD = re.compile(r"\w+")
STEMS = (4, 6)
BUCKETS = 1 << 20
DIMENSIONS = 4
WIDTHS = (1, 2, 3)
FILTERS = 4
PADDING = max(WIDTHS) - 1
# Words whose filter responses a worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
FLAG_AT = 0.7
# The curve is fitted on unseen texts only if they hold this many of either kind.
CALIBRATION_TEXTS = 20


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def features_of(words: list[str]) -> np.ndarray:
    """Bucket numbers of each word and its stems; a word shorter than a stem repeats its own bucket."""
    crc = zlib.crc32
    found = []
    for word in words:
        whole = crc(word.encode("utf-8", "replace")) % BUCKETS
        found.append(whole)
        found += [crc(f"{word[:n]}*".encode("utf-8", "replace")) % BUCKETS if len(word) > n else whole for n in STEMS]
    return np.array(found, np.int64).reshape(-1, 1 + len(STEMS))


@dataclass
class TextNetwork:
    embeddings: np.ndarray
    filters: np.ndarray  # (offset of the filter's width and word, dimension, filter)
    bias: np.ndarray
    output: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def responses(self, features: np.ndarray) -> np.ndarray:
        """What each word adds to each filter at each offset."""
        vectors = self.embeddings[features].mean(1)
        return np.einsum("nd,odf->nof", vectors, self.filters).astype(np.float32)

    def strongest(self, responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's greatest response in one text and its position."""
        padded = np.zeros((max(len(responses), 1) + PADDING, *responses.shape[1:]), np.float32)
        padded[: len(responses)] = responses
        values, places, offset, last = [], [], 0, len(padded) - PADDING
        for width in WIDTHS:
            total = sum(padded[i : i + last, offset + i] for i in range(width))
            at = total.argmax(0)
            places.append(at)
            values.append(total[at, np.arange(FILTERS)])
            offset += width
        return np.concatenate(values), np.concatenate(places)

    def margin(self, strongest: np.ndarray) -> np.ndarray:
        return np.tanh(strongest + self.bias) @ self.output[:-1] + self.output[-1]

    def score(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.intercept, -30, 30)))


def starting_network(documents: list[np.ndarray], toxic: np.ndarray, seed: int) -> TextNetwork:
    """First embedding dimension: log odds of a feature in toxic texts, cautious for rare ones."""
    rng = np.random.default_rng(seed)
    counts = np.zeros((2, BUCKETS), np.float32)
    for features, label in zip(documents, toxic):
        counts[int(label), np.unique(features)] += 1
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    odds = np.log((counts[1] + 10 * share) / (counts[0] + 10 * (1 - share))) - np.log(share / (1 - share))
    embeddings = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    seen = counts.sum(0) > 0
    embeddings[seen] = rng.normal(0, 0.05, (int(seen.sum()), DIMENSIONS))
    embeddings[:, 0] = np.clip(odds / 2, -1.5, 1.5)
    filters = rng.normal(0, 0.1, (sum(WIDTHS), DIMENSIONS, FILTERS)).astype(np.float32)
    offset = 0
    for width in WIDTHS:
        filters[offset : offset + width, 0, 0] = 1.0
        offset += width
    size = len(WIDTHS) * FILTERS
    output = rng.normal(0, 0.1, size + 1)
    output[:-1:FILTERS] = 1.0
    return TextNetwork(embeddings, filters, np.full(size, -0.5), output)


def train(texts: list[str], labels: list[int], languages: list[str | None], epochs: int = 4, seed: int = 5,
          rate: float = 0.05) -> TextNetwork:
    """Fit the network on four fifths of the texts; calibrate its score and thresholds on all the rest."""
    toxic = np.array(labels, float)
    words: dict[str, int] = {}
    documents = [np.array([words.setdefault(w, len(words)) for w in words_of(text)], np.int64) for text in texts]
    features = features_of(list(words))
    held = np.arange(len(texts)) % 5 == 4
    learn = np.flatnonzero(~held)
    network = starting_network([features[documents[i]] for i in learn], toxic[learn], seed)
    if len(learn) and 0 < toxic[learn].sum() < len(learn):
        _descend(network, [documents[i] for i in learn], features, toxic[learn], epochs, seed, rate)
    known = network.responses(features)
    margins = np.array([network.margin(network.strongest(known[d])[0]) for d in documents]).reshape(-1)
    enough = min(toxic[held].sum(), (1 - toxic[held]).sum()) >= CALIBRATION_TEXTS
    check = np.flatnonzero(held) if enough else np.arange(len(texts))
    network.slope, network.intercept = logistic_curve(margins[check], toxic[check])
    # Toxic texts are rare, which keeps their scores low; the limit stands where flagging gives the best F1.
    best = best_threshold(network.score(margins[check]), toxic[check])
    network.intercept += log_odds(FLAG_AT) - log_odds(best)
    scores = network.score(margins[check])
    for language in {languages[i] for i in check} - {None}:
        own = np.array([languages[i] == language for i in check])
        network.thresholds[language] = best_threshold(scores[own], toxic[check][own])
    return network


def log_odds(share: float) -> float:
    return float(np.log(share / (1 - share)))


def best_threshold(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The score from which flagging gives the best F1; FLAG_AT if no text is toxic."""
    if not toxic.sum():
        return FLAG_AT
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(toxic[order])
    best = int(np.argmax(2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())))
    following = scores[order[best + 1]] if best + 1 < len(order) else 0.0
    return float(np.clip((scores[order[best]] + following) / 2, 0.01, 0.99))


def _descend(network: TextNetwork, documents: list[np.ndarray], features: np.ndarray, toxic: np.ndarray,
             epochs: int, seed: int, rate: float, batch: int = 64) -> None:
    """Gradient steps on the logistic loss. Only the words at the strongest responses carry a gradient."""
    rng = np.random.default_rng(seed)
    offsets = np.cumsum((0, *WIDTHS[:-1]))
    for epoch in range(epochs):
        known = network.responses(features)
        step = rate / (1 + epoch)
        order = rng.permutation(len(documents))
        for start in range(0, len(order), batch):
            chosen = order[start : start + batch]
            found = [network.strongest(known[documents[i]]) for i in chosen]
            hidden = np.tanh(np.array([values for values, _ in found]) + network.bias)
            p = 1 / (1 + np.exp(-np.clip(hidden @ network.output[:-1] + network.output[-1], -30, 30)))
            error = (p - toxic[chosen]) / len(chosen)
            inner = error[:, None] * network.output[:-1] * (1 - hidden**2)
            filter_gradient = np.zeros_like(network.filters)
            for row, i in enumerate(chosen):
                places = found[row][1]
                for k, width in enumerate(WIDTHS):
                    for f in range(FILTERS):
                        slope = inner[row, k * FILTERS + f]
                        at = documents[i][places[k * FILTERS + f] : places[k * FILTERS + f] + width]
                        if abs(slope) < 1e-6 or not len(at):
                            continue
                        buckets = features[at]
                        filter_gradient[offsets[k] : offsets[k] + len(at), :, f] += slope * network.embeddings[buckets].mean(1)
                        pull = slope * network.filters[offsets[k] : offsets[k] + len(at), :, f] / buckets.shape[1]
                        np.subtract.at(network.embeddings, buckets, (step * pull)[:, None, :])
            network.output -= step * np.append(hidden.T @ error, error.sum())
            network.bias -= step * inner.sum(0)
            network.filters -= (step * filter_gradient).astype(np.float32)


def _scorer(network: TextNetwork):
    """Scores batches of texts; remembers what each word adds to the filters."""
    memory: dict[str, int] = {}
    known = np.zeros((0, sum(WIDTHS), FILTERS), np.float32)

    def score(texts: list[str | None]) -> np.ndarray:
        nonlocal known
        margins = np.empty(len(texts))
        for i, text in enumerate(texts):
            words = words_of(text)
            fresh = [w for w in dict.fromkeys(words) if w not in memory]
            if fresh:
                if len(memory) > REMEMBERED_WORDS:
                    memory.clear()
                    fresh = list(dict.fromkeys(words))
                start = len(memory)
                memory.update(zip(fresh, range(start, start + len(fresh))))
                if len(memory) > len(known):
                    known = np.concatenate([known[:start], np.zeros((len(memory) + 50_000 - start, *known.shape[1:]), np.float32)])
                known[start : start + len(fresh)] = network.responses(features_of(fresh))
            margins[i] = network.margin(network.strongest(known[[memory[w] for w in words]])[0]) if words else (
                network.margin(network.strongest(known[:0])[0]))
        return network.score(margins)

    return score


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, most_training_rows: int = 8000,
    id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", label_column: str = "toxic",
) -> DataFrame:
    """(id, score double, flagged boolean) for every row.

    ``score`` depends on the text alone. ``flagged`` compares it with the
    threshold that suits the row's language best, or 0.7 for a language
    without labelled toxic texts. Fits on at most ``most_training_rows``
    labelled texts. NULL and empty texts get the score of a text without words.
    """
    rows = training_rows(docs, labels, label_column, most_training_rows, (language_column,), id_column, text_column)
    network = train([r["text"] for r in rows], [r["label"] for r in rows], [r[language_column] for r in rows])
    used = np.flatnonzero(network.embeddings.any(1))
    small = network.embeddings[used]
    rest = (network.filters, network.bias, network.output, network.slope, network.intercept, network.thresholds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        embeddings = np.zeros((BUCKETS, DIMENSIONS), np.float32)
        embeddings[used] = small
        copy = TextNetwork(embeddings, *rest)
        score = _scorer(copy)
        for batch in batches:
            scores = score(batch.column(1).to_pylist())
            limits = np.array([copy.thresholds.get(x, FLAG_AT) for x in batch.column(2).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array(scores >= limits)], names=["id", "score", "flagged"])

    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
    return texts.mapInArrow(run, f"id {kind}, score double, flagged boolean").withColumnRenamed("id", id_column)
