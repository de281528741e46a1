"""Grade how toxic texts are with a cumulative-link ordinal regression.

The model has one weight per text feature and one threshold between neighbouring grades:
P(grade > k) = sigmoid(score - threshold k). All thresholds share the weights, so rare severe
examples also sharpen the lower grades. Features are the words of a text and their beginnings
(offensive words are often extended or inflected), hashed into a fixed number of slots. An L1
penalty leaves weights only where the labels support them.

Fitting uses a bounded sample of labelled texts; grading reads every text whole. A text's score is
the sum over its distinct words, so each word is weighed once per worker and then looked up.

Defined cases: a NULL or empty text has no features and gets the grade probabilities of the
thresholds alone. Labels that are NULL are left out of the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 18
MAX_LABELLED = 4_000
PREFIXES = (4, 5, 6, 7)
STEPS = 300
PENALTY = 1e-3
RATE = 3.0
MAX_FEATURES = 4_096  # those that lean most towards or away from the higher grades
MIN_TEXTS = 3  # features of fewer labelled texts tell nothing about others
LIMIT = 0.5  # expected grade above which a document counts as toxic
_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
_CACHED_WORDS = 100_000  # in each worker, about 10 MB


def word_slots(word: str) -> list[int]:
    """The slots of a word's features."""
    word = word.lower().strip(_EDGES)
    parts = ["=" + word, *(word[:n] for n in PREFIXES if len(word) >= n)] if word else []
    return [xxhash.xxh32_intdigest(p) % SLOTS for p in parts]


def distinct_words(text: str | None) -> set[str]:
    return {w.lower().strip(_EDGES) for w in (text or "").split()}


@dataclass(frozen=True)
class OrdinalModel:
    """Shared feature weights and ascending thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, scores: np.ndarray) -> np.ndarray:
        """Expected grade: the sum of the chances of passing each threshold."""
        return (1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -60, 60)))).sum(1)


def fit_ordinal(slots: list[np.ndarray], grades: np.ndarray, steps: int = STEPS, penalty: float = PENALTY) -> OrdinalModel:
    """Fit by accelerated proximal gradient steps on the cumulative-link likelihood.

    ``slots`` holds each text's feature slots, repeated per distinct word.
    """
    top = int(grades.max(initial=0))
    passed = grades[:, None] > np.arange(max(top, 1))[None, :]
    rate = np.clip(passed.mean(0), 1e-4, 1 - 1e-4) if len(grades) else np.full(1, 1e-4)
    theta = -np.log(rate / (1 - rate))
    if not len(grades) or not top:
        return OrdinalModel(np.zeros(SLOTS), theta)
    owner = np.repeat(np.arange(len(slots)), [len(s) for s in slots])
    pairs, value = np.unique(owner * SLOTS + np.concatenate(slots), return_counts=True)
    owner, column = pairs // SLOTS, pairs % SLOTS
    spread = np.bincount(column, minlength=SLOTS)
    lean = np.bincount(column, value * (passed - rate).sum(1)[owner], SLOTS) / np.sqrt(spread + 1.0)
    used = np.sort(np.argsort(-np.abs(np.where(spread >= MIN_TEXTS, lean, 0)), kind="stable")[:MAX_FEATURES])
    place = np.full(SLOTS, -1)
    place[used] = np.arange(len(used))
    own = place[column] >= 0
    owner, column = owner[own], place[column[own]]
    scale = 1 / np.sqrt(spread[used] + 1.0)
    value = value[own] * scale[column]
    w, speed, speed_theta = np.zeros(len(used)), np.full(len(used), 1e-8), np.full(len(theta), 1e-8)
    for _ in range(steps):
        score = np.bincount(owner, value * w[column], len(grades))
        wrong = 1 / (1 + np.exp(np.clip(theta[None, :] - score[:, None], -60, 60))) - passed
        slope = np.bincount(column, value * wrong.sum(1)[owner], len(used)) / len(grades)
        speed += slope ** 2
        step = RATE / np.sqrt(speed)
        w -= step * slope
        w = np.sign(w) * np.maximum(np.abs(w) - step * penalty * scale, 0)
        slope = -wrong.mean(0)
        speed_theta += slope ** 2
        theta = np.sort(theta - 0.1 * slope / np.sqrt(speed_theta))
    weights = np.zeros(SLOTS)
    weights[used] = w * scale
    return OrdinalModel(weights, theta)


def fit_toxicity(docs: DataFrame, labels: DataFrame, grade: str = "toxic", most: int = MAX_LABELLED) -> OrdinalModel:
    """Fit on at most ``most`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and a column of whole grades from 0.
    """
    chosen = (labels.select("doc_id", F.col(grade).cast("int").alias("grade")).where(F.col("grade").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    def slots(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            own = [np.array([s for w in distinct_words(text) for s in word_slots(w)], "<i4").tobytes() for text in part["text"]]
            yield pd.DataFrame({"doc_id": part["doc_id"], "grade": part["grade"], "slots": own})

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "grade", "text")
            .mapInPandas(slots, "doc_id long, grade int, slots binary").collect())
    rows.sort(key=lambda r: r["doc_id"])
    return fit_ordinal([np.frombuffer(r["slots"], "<i4") for r in rows], np.array([r["grade"] for r in rows], int))


def severity(model: OrdinalModel):
    """A column function: the expected grade of each text."""
    used = np.flatnonzero(model.weights)
    weight_of = dict(zip(used.tolist(), model.weights[used].tolist()))
    known: dict[str, tuple[str, float] | None] = {}

    def weigh(word: str) -> tuple[str, float] | None:
        weight = sum(weight_of.get(s, 0.0) for s in word_slots(word))
        return (word.lower().strip(_EDGES), weight) if weight else None

    thresholds = OrdinalModel(np.zeros(0), model.thresholds)

    @F.udf("double", useArrow=False)  # takes 100 texts at a time, which an Arrow batch would hold by the thousand
    def graded(text: str | None) -> float:
        words = set((text or "").split())
        if len(known) > _CACHED_WORDS:
            known.clear()
        known.update([(w, weigh(w)) for w in words if w not in known])
        score = sum(weight for _, weight in sorted(set(map(known.__getitem__, words)) - {None}))
        return float(thresholds.severity(np.array([score], float))[0])

    return graded


def grade_documents(docs: DataFrame, model: OrdinalModel, limit: float = LIMIT) -> DataFrame:
    """Add ``severity``, the expected grade, and ``toxic``, whether it exceeds ``limit``."""
    kept = [c for c in docs.columns if c not in ("severity", "toxic")]
    return docs.withColumn("severity", severity(model)("text")).select(*kept, "severity").withColumn("toxic", F.col("severity") > limit)
