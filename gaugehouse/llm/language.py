"""Language identification using averaged hashed subword embeddings and a linear softmax.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Part of the sample
is held out from training to calibrate the scores and the rejection threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from gaugehouse.llm import arrays
from gaugehouse.llm.arrays import RaggedArray
from gaugehouse.llm.frames import pack_columns, unpack_columns
from gaugehouse.llm.texts import LETTERS, SPACE, concat_texts, iter_batches, text_udf
from gaugehouse.llm.training import SampleLimits, collect_sample

UNDETERMINED = "und"
# The model is sent to every task, and takes half a megabyte per language.
MAX_LANGUAGES = 512
_LETTER_PATTERN = r"\p{L}"
_BUCKET_BITS = 17
_MAX_SUBWORD_LENGTH = 4
# Knuth's multiplier for hashing 32-bit numbers.
_GOLDEN_RATIO = np.uint32(2654435761)
# Hold out every Nth text of each language for calibration.
_CALIBRATE_EVERY = 5
# Scores below the lower bound are always rejected; those at or above the upper bound never are.
_THRESHOLD_RANGE = 0.5, 0.9


@dataclass(frozen=True)
class LanguageModel:
    """Classifier with one logit per language and subword bucket (embeddings times output layer).

    The mean logits of a text with ``n`` subwords are scaled by ``sharpness * n / (n + damping)``,
    so short texts are scored with lower confidence.
    """

    languages: tuple[str, ...]
    logits: np.ndarray
    sharpness: float = 1.0
    damping: float = 0.0
    threshold: float = _THRESHOLD_RANGE[0]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        dimensions: int = 16,
        n_steps: int = 12_000,
        false_rejection_rate: float = 0.002,
        bound: SampleLimits = SampleLimits(max_bytes=8 * 2**20),
    ) -> LanguageModel:
        """Train on ``text`` and ``lang`` from a language-balanced sample limited by ``bound``.

        Rows with a null ``lang`` or no letters are ignored, and duplicates count once. The
        threshold is the ``false_rejection_rate`` quantile of the scores of correctly classified
        calibration texts, clipped to [0.5, 0.9].
        """
        examples = docs.select("text", col("lang").cast("string").alias("label"))
        sample = collect_sample(
            examples.filter(col("text").rlike(_LETTER_PATTERN)), bound, balanced=True
        )
        languages, labels = np.unique(
            np.array(sample["label"], object), return_inverse=True
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"Cannot learn more than {MAX_LANGUAGES} languages")
        label_order = np.argsort(labels, kind="stable")
        is_holdout = np.empty(len(labels), bool)
        is_holdout[label_order] = (
            arrays.concat_ranges(1, np.bincount(labels)) % _CALIBRATE_EVERY == 0
        )
        texts = sample["text"].combine_chunks()
        bags = _build_subword_bags(texts.filter(~is_holdout))
        logits = _fit_sgd(
            bags, labels[~is_holdout], len(languages), dimensions, n_steps
        )
        model = cls(tuple(languages), logits)
        if not is_holdout.any():
            return model
        return model._calibrated(
            texts.filter(is_holdout), labels[is_holdout], false_rejection_rate
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its probability ``score`` and a ``rejected`` flag to ``docs``.

        The full ``text`` is the only input, and the new columns replace any with the same names.
        Texts that are null or have no letters are rejected as ``und`` with score 0, as is every
        text if the model has no languages. Other texts get the most probable language, with ties
        broken by name, and are rejected if the score is below the threshold. All rows are
        returned, including duplicates.
        """
        text = col("text").cast("string")
        predict_udf = text_udf(self._predict, "language string, score double", 2**17)
        scored_df = pack_columns(
            docs, found=predict_udf(when(text.rlike(_LETTER_PATTERN), text))
        )
        score = col("found.score")
        return unpack_columns(
            scored_df,
            lang_pred=col("found.language"),
            score=score,
            rejected=score < self.threshold,
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        probs = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            has_letter = texts.is_valid().to_numpy(zero_copy_only=False)
            probs[:, 1:] = self._chances(*self._sums(texts)) * has_letter[:, None]
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        return arrays.to_arrow_struct(language=predictions, score=probs.max(axis=1))

    def _sums(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the summed logits and subword count for each text."""
        logit_sums = np.zeros((len(self.languages), len(texts)))
        n_subwords = np.zeros(len(texts))
        for ngrams in hash_subwords(texts):
            n_subwords += ngrams.sizes
            logit_sums += [
                RaggedArray(row.take(ngrams.values), ngrams.offsets).sums()
                for row in self.logits
            ]
        return logit_sums.T, n_subwords

    def _chances(self, logit_sums: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        return _softmax(
            logit_sums
            * (self.sharpness / np.maximum(n_subwords + self.damping, 1))[:, None]
        )

    def _calibrated(
        self, texts: pa.Array, labels: np.ndarray, false_rejection_rate: float
    ) -> LanguageModel:
        logit_sums, n_subwords = map(
            np.concatenate, zip(*(self._sums(batch) for [batch] in iter_batches(texts)))
        )
        # Label smoothing keeps the sharpness finite when no calibration text is misclassified.
        n_languages = len(self.languages)
        targets = (np.eye(n_languages)[labels] * len(labels) + 1 / n_languages) / (
            len(labels) + 1
        )
        grid = product(2 ** np.arange(-3, 4.1, 0.25), (0, 4, 16, 64))
        model = max(
            (
                replace(self, sharpness=sharpness, damping=damping)
                for sharpness, damping in grid
            ),
            key=lambda candidate: (
                targets * np.log(candidate._chances(logit_sums, n_subwords) + 1e-300)
            ).sum(),
        )
        probs = model._chances(logit_sums, n_subwords)
        scores = np.sort(probs.max(axis=1)[probs.argmax(axis=1) == labels])
        threshold = np.append(0, scores)[int(false_rejection_rate * (len(scores) + 1))]
        return replace(model, threshold=float(np.clip(threshold, *_THRESHOLD_RANGE)))


def hash_subwords(texts: pa.Array) -> Iterator[RaggedArray]:
    """Yield the hashed byte n-grams of each text's space-padded words, for n from 2 to 4."""
    data, offsets = concat_texts(texts)
    data = np.frombuffer(data.translate(LETTERS), np.uint8)
    is_letter = data != SPACE
    ngrams = data.astype(np.uint32)
    is_within_word = np.ones(len(data) - 1, bool)
    for length in range(2, _MAX_SUBWORD_LENGTH + 1):
        ngrams = ngrams[:-1] << 8 | data[length - 1 :]
        starts = np.flatnonzero(is_within_word & (ngrams != SPACE << 8 | SPACE))
        buckets = ngrams.take(starts) * _GOLDEN_RATIO >> 32 - _BUCKET_BITS
        yield RaggedArray(buckets.astype(np.intp), np.searchsorted(starts, offsets))
        is_within_word = is_within_word[:-1] & is_letter[length - 1 : -1]


def _build_subword_bags(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct subword buckets and their relative frequencies."""
    bags = []
    for [batch] in iter_batches(texts):
        for ngrams_by_length in zip(
            *(ngrams.lists() for ngrams in hash_subwords(batch))
        ):
            buckets, counts = np.unique(
                np.concatenate(ngrams_by_length), return_counts=True
            )
            bags.append(
                (buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32))
            )
    return bags


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _fit_sgd(
    bags: list, labels: np.ndarray, n_languages: int, dimensions: int, n_steps: int
) -> np.ndarray:
    """Fit both layers by SGD with linear learning rate decay and return their product."""
    rng = np.random.default_rng(0)
    # Unseen subwords keep a zero embedding, so they do not contribute to any language's logit.
    embeddings = np.zeros((2**_BUCKET_BITS, dimensions), np.float32)
    output_weights = rng.normal(
        0, dimensions**-0.5, (n_languages, dimensions)
    ).astype(np.float32)
    indices = rng.integers(len(bags), size=min(n_steps, 50 * len(bags))) if bags else []
    for i, lr in zip(indices, np.linspace(0.5, 0, len(indices), dtype=np.float32)):
        buckets, freqs = bags[i]
        vectors = embeddings.take(buckets, axis=0)
        hidden = freqs @ vectors
        error = _softmax(output_weights @ hidden)
        error[labels[i]] -= 1
        # Normalise each update so that its effect on the logits is independent of text length.
        embeddings[buckets] = vectors - np.outer(
            freqs * (lr / (freqs @ freqs)), error @ output_weights
        )
        output_weights -= np.outer(error, hidden * (lr / (1 + hidden @ hidden)))
    return output_weights @ embeddings.T
