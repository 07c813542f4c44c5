"""NBSVM text classifier: a linear SVM on binary n-gram features scaled by naive Bayes ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012). The hinge loss is minimised as in Hsieh
et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008). Margins are converted
to probabilities with Platt scaling, fitted on cross-validated margins.

Features are computed per passage and then averaged. If they were computed over the whole text, a
short and varied opening would outweigh any amount of repetitive junk after it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from gaugehouse.llm import arrays
from gaugehouse.llm.arrays import RaggedArray
from gaugehouse.llm.texts import (
    ALPHANUMERICS,
    SPACE,
    TokenizedTexts,
    iter_batches,
    text_udf,
)
from gaugehouse.llm.training import SampleLimits, collect_sample, sample_labelled_texts

_FEATURE_BITS = 20
_PASSAGE_WORDS = 128
_N_FOLDS = 3
_MAX_EPOCHS = 100
_TOLERANCE = 0.1
# Maps each byte to a character class by range: digit, uppercase, lowercase or non-ASCII.
_BYTE_CLASSES = np.searchsorted([ord("A"), ord("a"), 128], np.arange(256), "right")

# The sparse vector of one text: its distinct feature indices and their values.
SparseRow = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NBSVM:
    """One-vs-rest linear models with calibrated weights. Binary classification uses one model."""

    classes: tuple
    weights: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        classes: Sequence,
        *,
        cost: float = 1.0,
        bound: SampleLimits = SampleLimits(),
    ) -> NBSVM:
        """Train on the ``text`` and ``label`` columns of a sample limited by ``bound``.

        Null labels and labels outside ``classes`` are ignored, and examples are deduplicated. A
        class with none or all of the examples falls back to its smoothed prior. With no examples,
        all classes are equally likely.
        """
        sample = collect_sample(examples.filter(col("label").isin(*classes)), bound)
        texts = sample["text"].combine_chunks()
        labels = sample["label"].to_pylist()
        rows = [
            row for [batch] in iter_batches(texts) for row in extract_features(batch)
        ]
        target_classes = classes[1:] if len(classes) == 2 else classes
        targets = (
            np.array([label == positive for label in labels], bool)
            for positive in target_classes
        )
        weights, intercepts = zip(
            *(_fit_calibrated(rows, target, cost) for target in targets)
        )
        return cls(tuple(classes), np.array(weights, np.float32), np.array(intercepts))

    def posterior(self, text: Column) -> Column:
        """Return the class probabilities for the full text. Null is treated as an empty text."""
        return text_udf(self._posteriors, "array<double>")(text.cast("string"))

    def _posteriors(self, texts: pa.Array) -> pa.Array:
        passages, offsets, values = _build_passage_indicators(texts)
        passage_sums = (
            RaggedArray(w.take(passages.values), passages.offsets).sums()
            for w in self.weights
        )
        margins = np.column_stack(
            [RaggedArray(sums * values, offsets).sums() for sums in passage_sums]
        )
        probs = _sigmoid(margins + self.intercepts)
        if len(self.classes) == 2:
            probs = np.column_stack([1 - probs, probs])
        return arrays.matrix_to_arrow(probs / probs.sum(axis=1, keepdims=True))


def score_quality(
    docs: DataFrame, labels: DataFrame, *, bound: SampleLimits = SampleLimits()
) -> DataFrame:
    """Train on ``labels`` and add ``score``, the probability that ``quality`` is 1, to ``docs``.

    The tables are joined on ``doc_id``, and the text is the model's only input. ``predicted`` is 1
    if the score is at least 0.5, else 0. Both columns overwrite existing ones of the same name.
    Every row is scored, including duplicates, and null text is treated as empty. Null ids and
    labels are excluded from training; with no valid labels, every score is 0.5.
    """
    model = NBSVM.fit(
        sample_labelled_texts(docs, labels, col("quality"), bound), (0, 1), bound=bound
    )
    scored = docs.withColumn("score", model.posterior(col("text"))[1])
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def extract_features(texts: pa.Array) -> list[SparseRow]:
    """Return one sparse vector per text: the mean of its passages' indicator vectors."""
    passages, offsets, values = _build_passage_indicators(texts)
    values = np.repeat(values, passages.sizes)
    rows = []
    for start, end in pairwise(passages.offsets[offsets]):
        features, inverse = np.unique(passages.values[start:end], return_inverse=True)
        totals = np.bincount(inverse, values[start:end])
        rows.append((features.astype(np.int32), totals.astype(np.float32)))
    return rows


def _build_passage_indicators(
    texts: pa.Array,
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return hashed n-grams per passage, passage offsets per text, and a feature value per passage.

    The n-grams are unigrams and bigrams of words and of word shapes. The feature value scales a
    passage's vector to an L2 norm of 1 / (number of passages in the text).
    """
    words = TokenizedTexts.of(texts, ALPHANUMERICS)
    n_words = np.diff(words.offsets)
    n_passages = -(-n_words // _PASSAGE_WORDS)
    text_idx = np.repeat(np.arange(len(texts)), n_passages)
    starts = (
        words.offsets[text_idx]
        + arrays.concat_ranges(0, n_passages)
        * n_words[text_idx]
        // n_passages[text_idx]
    )
    hashes = RaggedArray(words.hashes().values, np.append(starts, words.offsets[-1]))
    shapes = RaggedArray(_hash_word_shapes(words, hashes.values), hashes.offsets)

    ngrams = [
        hashes,
        shapes,
        arrays.hash_ngrams(hashes, 2),
        arrays.hash_ngrams(shapes, 2),
    ]
    keys = [
        ngram.owners() << _FEATURE_BITS
        | (ngram.values >> 64 - _FEATURE_BITS).view(np.int64)
        for ngram in ngrams
    ]
    bounds = np.arange(len(starts) + 1) << _FEATURE_BITS
    # Downcast first, because narrower integer types sort much faster.
    keys = arrays.distinct(np.concatenate(keys).astype(np.min_scalar_type(bounds[-1])))
    keys = keys.astype(np.int64)
    passages = RaggedArray(keys & 2**_FEATURE_BITS - 1, np.searchsorted(keys, bounds))
    return (
        passages,
        arrays.sizes_to_offsets(n_passages),
        passages.sizes**-0.5 / n_passages[text_idx],
    )


def _hash_word_shapes(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's capitalisation, trailing punctuation and whether it repeats the previous one.

    These features let the model recognise a writing style in words not seen during training.
    """
    data = words.original
    shapes = (~arrays.run_start_mask(hashes)).astype(np.int64)
    shapes[words.offsets[words.offsets < len(shapes)]] = 0
    for char in (data.take(words.starts), data.take(words.ends - 1)):
        shapes = shapes << 2 | _BYTE_CLASSES.take(char)
    for trailing_idx in (words.ends, words.ends + 1):
        shapes = shapes << 8 | data.take(trailing_idx) * (
            words.translated.take(trailing_idx) == SPACE
        )
    return arrays.splitmix64(shapes.view(np.uint64))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def log_count_ratios(rows: Sequence[SparseRow], is_positive: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's frequency in positive rows to that in negative rows.

    Counts are smoothed towards a ratio of 1, so rare features get little weight.
    """
    counts = np.zeros((2, 2**_FEATURE_BITS), np.float32)
    for (features, _), label in zip(rows, is_positive.tolist()):
        np.add.at(counts[int(label)], features, np.float32(1))
    totals = counts.sum(axis=1, keepdims=True) + 1
    negative, positive = np.log1p(counts * (totals.min() / totals))
    return positive - negative


def fit_hinge(
    rows: Sequence[SparseRow], is_positive: np.ndarray, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Minimise the hinge loss and return the weights, already scaled by ``ratios``, and intercept.

    Uses shrinking: rows well beyond the margin are skipped until the active set has converged.
    """
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    squared_ratios = np.square(ratios)
    hessian_diag = [
        float(squared_ratios.take(features) @ values**2) + 1
        for features, values in rows
    ]
    weights = np.zeros_like(ratios)
    intercept = 0.0
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    active = range(len(rows))
    for _ in range(_MAX_EPOCHS):
        max_violation, next_active = 0.0, []
        for i in rng.permutation(active).tolist():
            features, values = rows[i]
            gradient = (
                signs[i] * (float(weights.take(features) @ values) + intercept) - 1
            )
            step = min(max(duals[i] - gradient / hessian_diag[i], 0), cost) - duals[i]
            if step:
                duals[i] += step
                np.add.at(
                    weights,
                    features,
                    step * signs[i] * values * squared_ratios.take(features),
                )
                intercept += step * signs[i]
                max_violation = max(max_violation, abs(gradient))
            if duals[i] > 0 or gradient < _TOLERANCE:
                next_active.append(i)
        if max_violation <= _TOLERANCE and len(active) == len(rows):
            break
        active = next_active if max_violation > _TOLERANCE else range(len(rows))
    return weights, intercept


def _fit_calibrated(
    rows: Sequence[SparseRow], is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    def fit_subset(indices: np.ndarray) -> tuple[np.ndarray, float]:
        subset = [rows[i] for i in indices], is_positive[indices]
        return fit_hinge(*subset, log_count_ratios(*subset), cost)

    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    prior_model = np.zeros(2**_FEATURE_BITS), np.log(
        (n_positive + 1) / (n_negative + 1)
    )
    if not n_positive or not n_negative:
        return prior_model
    weights, intercept = fit_subset(np.arange(len(rows)))
    if min(n_positive, n_negative) < _N_FOLDS:
        return weights, intercept
    margins = np.zeros(len(rows))
    indices_by_class = np.argsort(is_positive, kind="stable")
    for fold in range(_N_FOLDS):
        held_out = indices_by_class[fold::_N_FOLDS]
        fold_weights, fold_intercept = fit_subset(
            np.setdiff1d(indices_by_class, held_out)
        )
        for i in held_out:
            features, values = rows[i]
            margins[i] = fold_weights.take(features) @ values + fold_intercept
    slope, offset = _fit_platt_scaling(margins, is_positive)
    return (weights * slope, intercept * slope + offset) if slope > 0 else prior_model


def _fit_platt_scaling(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit a sigmoid to the smoothed labels and return its slope and offset."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs, params = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)

    def log_loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, inputs @ candidate) - targets * (inputs @ candidate)
        ).sum()

    for _ in range(50):
        probs = _sigmoid(inputs @ params)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (probs - targets))
        params = min(
            (params - step / 2**halvings for halvings in range(8)), key=log_loss
        )
    return params
