"""Resample a corpus to target mixture weights when documents have soft domain assignments.

A document with rate ``r`` is sampled ``r`` times on average, and contributes ``r`` times its tokens
to the domains in proportion to its posterior. The rates minimise the squared residuals of all
targets by accelerated projected gradient descent (Beck and Teboulle, 2009). Residuals are
preconditioned by the inverse of the domain overlap matrix, which makes a step size of 1 safe and
keeps large domains from dominating small ones.

Sources are disjoint, so the inverse needs only a matrix over the domains (a Schur complement) and
one scalar per source. Per-source state therefore stays in a DataFrame, whatever its cardinality.
Each step updates a rate by its posterior times one short vector, and by its source's residual.
Tasks replay the steps, so an iteration is one scan, joined to that DataFrame, that stores one row
per source.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    col,
    count_if,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gaugehouse.llm import arrays
from gaugehouse.llm.frames import (
    compact_partitions,
    pack_columns,
    uniform,
    unpack_columns,
)
from gaugehouse.llm.nbsvm import NBSVM
from gaugehouse.llm.texts import NON_WHITESPACE, TokenizedTexts, text_udf
from gaugehouse.operators.joins import Lookup
from gaugehouse.scratch import checkpoint_with_metrics, create_scratch_folder, stored

# Keeps the preconditioner finite when domains overlap completely or have no documents.
_RIDGE = 1e-3
# Stop early after _PATIENCE consecutive steps with a relative loss improvement below _LEAST_GAIN.
_PATIENCE, _LEAST_GAIN = 5, 0.005

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MixtureTargets:
    """Relative target weights for a mixture with ``size`` times the corpus's token count.

    ``domains`` weights the classifier's classes. ``sources``, if given, also weights the values of
    the ``source`` column. It is either a DataFrame of ``source`` and ``weight``, or a mapping in
    which the key None covers null and all unlisted sources. Missing weights default to 0. No
    document is sampled more than ``max_rate`` times on average.

    ``size=None`` selects the largest mixture for which every domain and source has enough tokens.
    If that would shrink the mixture by more than half, the scarcest ones fall below target instead.
    """

    domains: Mapping[object, float]
    sources: DataFrame | Mapping[str | None, float] | None = None
    size: float | None = 1.0
    max_rate: float = 4.0


@dataclass(frozen=True)
class Mixture:
    """Documents with their sampling rates, plus target and expected token counts per domain.

    If source weights were given, ``sources`` has ``wanted`` and ``expected`` for each ``source``.
    """

    docs: DataFrame
    names: tuple
    wanted: np.ndarray
    expected: np.ndarray
    sources: DataFrame | None

    def draw(self) -> DataFrame:
        """Repeat each document ``n_copies`` times, with a 0-based index in the ``copy`` column."""
        sampled_df = self.docs.filter("n_copies > 0")
        return sampled_df.withColumn(
            "copy", explode(sequence(lit(0), col("n_copies") - 1))
        )


def tempered_source_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Return a smoothed ``weight`` per ``source``: its total text bytes raised to ``exponent``."""
    weight = F.pow(F.sum(zeroifnull(octet_length("text"))), exponent).alias("weight")
    return docs.groupBy(col("source").cast("string").alias("source")).agg(weight)


def fit_mixture(
    docs: DataFrame,
    classifier: NBSVM,
    targets: MixtureTargets,
    *,
    n_tokens: Column | None = None,
    tolerance: float = 1e-3,
    max_iterations: int = 60,
    seed: int = 0,
) -> Mixture:
    """Fit a sampling rate for each row of ``docs`` so that expected token counts match ``targets``.

    Adds ``n_tokens`` (the word count of ``text``, unless a column is given), ``posterior``,
    ``rate`` and ``n_copies``, replacing any columns with the same names. ``n_copies`` is the rate
    stochastically rounded using a hash of ``doc_id``, text and ``seed``. Optimisation stops once
    every total is within ``tolerance`` of its target. An infeasible target, such as a share below
    every document's posterior, is approximated as closely as the rates allow, with a warning.

    All rows are returned. Rows without tokens, such as null texts, get rate 0. Duplicate rows each
    count and are sampled identically, and a null ID or source is treated as an ordinary value.
    Empty input produces an empty mixture.
    """
    text = col("text").cast("string")
    if n_tokens is None:
        n_tokens = text_udf(_count_words, "long")(text)
    feature_cols = {
        "n_tokens": n_tokens.cast("long"),
        "posterior": classifier.posterior(text),
    }
    scored_df = docs.withColumns(feature_cols).withColumn(
        "n_tokens", greatest("n_tokens", lit(0))
    )
    scored_df = stored(
        scored_df, create_scratch_folder(docs.sparkSession, "mixture") / "scored"
    )

    shares = _normalise_weights(targets.domains, classifier.classes)
    source, weights_df = _resolve_source_weights(docs.sparkSession, targets.sources)
    # Wrap the join key in a struct for a null-safe join, since null struct fields compare equal.
    input_cols = {name: col(name) for name in feature_cols} | {
        "source": struct(source.alias("name"))
    }
    probs = _array_to_columns("posterior", len(shares))
    features_df, metrics = checkpoint_with_metrics(
        scored_df.withColumns(input_cols).select(*input_cols),
        n_rows=F.count("*"),
        overlap=_sums([col("n_tokens") * p * q for p in probs for q in probs]),
    )
    features_df = compact_partitions(features_df, metrics["n_rows"])
    stats = _CorpusStats.of(
        features_df, weights_df, np.reshape(metrics["overlap"], (len(shares), -1))
    )
    size = (
        stats.largest_size(shares, targets.max_rate)
        if targets.size is None
        else targets.size
    )
    rates, domain_targets = (
        _SamplingRates(len(shares), size, targets.max_rate),
        shares * size * stats.n_tokens,
    )
    rates, sources = _fit_sampling_rates(
        features_df, stats, rates, domain_targets, tolerance, max_iterations
    )

    @arrow_udf("double")
    def compute_rate(
        tokens: pa.Array, posterior: pa.Array, centroid: pa.Array, residuals: pa.Array
    ) -> pa.Array:
        return pa.array(
            rates.of(posterior, centroid, residuals) * (tokens.to_numpy() > 0)
        )

    joined_df = sources.attach(
        pack_columns(scored_df, **input_cols), spread=list(feature_cols)
    )
    rates_df = unpack_columns(
        joined_df,
        rate=compute_rate.asNondeterministic()(*feature_cols, "centre", "misses"),
    )
    n_copies = floor(col("rate") + uniform("doc_id", "text", lit(seed)))
    source_totals_df = sources.rows.select(
        col("source.name").alias("source"), "wanted", "expected"
    )
    return Mixture(
        rates_df.withColumn("n_copies", n_copies),
        tuple(classifier.classes),
        domain_targets,
        np.array(sources.figures["totals"]),
        None if weights_df is None else source_totals_df,
    )


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(np.diff(TokenizedTexts.of(texts, NON_WHITESPACE).offsets))


def _normalise_weights(weights: Mapping, names: Sequence) -> np.ndarray:
    values = np.array([weights.get(name, 0) for name in names], float)
    if (
        not set(weights) <= set(names)
        or values.min() < 0
        or not 0 < values.sum() < np.inf
    ):
        raise ValueError(
            f"Expected weights for {list(names)}, none negative and not all 0"
        )
    return values / values.sum()


def _resolve_source_weights(
    spark: SparkSession, weights: DataFrame | Mapping | None
) -> tuple[Column, DataFrame | None]:
    """Return the source key expression and the weights DataFrame (None if there are no weights)."""
    source = col("source").cast("string")
    if isinstance(weights, DataFrame):
        return source, weights
    if not weights:
        return lit(None).cast("string"), None
    rows = list(zip(weights, _normalise_weights(weights, list(weights)).tolist()))
    source_key = when(
        source.isin([name for name in weights if name is not None]), source
    )
    return source_key, spark.createDataFrame(rows, "source string, weight double")


def _array_to_columns(col_name: str, length: int) -> list[Column]:
    return [col(col_name)[i].cast("double") for i in range(length)]


def _sums(values: Sequence[Column]) -> Column:
    return array(*(zeroifnull(F.sum(value)) for value in values))


@dataclass(frozen=True)
class _CorpusStats:
    """Corpus token counts and the token overlap between each pair of domains.

    ``sources`` has each source's ``n_tokens``, their breakdown by domain in ``domains``, and its
    target ``share``, which is null if no source weights were given.
    """

    sources: DataFrame
    n_sources: int
    n_tokens: int
    overlap: np.ndarray

    @classmethod
    def of(
        cls, features_df: DataFrame, weights_df: DataFrame | None, overlap: np.ndarray
    ) -> _CorpusStats:
        tokens = col("n_tokens")
        weight = col("weight").cast("double")
        df = features_df.withColumn("weight", lit(None).cast("double"))
        if weights_df is not None:
            source = struct(col("source").cast("string").alias("name")).alias("source")
            df = df.unionByName(
                weights_df.select(source, weight), allowMissingColumns=True
            )
        sources_df, metrics = checkpoint_with_metrics(
            df.groupBy("source").agg(
                zeroifnull(F.sum(tokens)).alias("n_tokens"),
                _sums(
                    [tokens * p for p in _array_to_columns("posterior", len(overlap))]
                ).alias("domains"),
                zeroifnull(F.sum(weight)).alias("weight"),
            ),
            n_sources=F.count("*"),
            n_tokens=zeroifnull(F.sum(tokens)),
            weight=zeroifnull(F.sum(weight)),
            n_negative=count_if(weight < 0),
        )
        is_valid = not metrics["n_negative"] and 0 < metrics["weight"] < np.inf
        if weights_df is not None and metrics["n_tokens"] and not is_valid:
            raise ValueError(
                "Expected weights for the sources, none negative and not all 0"
            )
        sources_df = sources_df.withColumn(
            "share", try_divide(weight, lit(metrics["weight"]))
        )
        n_sources = metrics["n_sources"]
        return cls(
            compact_partitions(sources_df, n_sources),
            n_sources,
            metrics["n_tokens"],
            overlap,
        )

    def largest_size(self, shares: np.ndarray, max_rate: float) -> float:
        """Return the largest mixture size for which every domain and source has enough tokens.

        A single tiny source could push that size towards zero. If it is less than half the size
        that maximises the tokens allocated to feasible targets, return the latter instead.
        """
        if not self.n_tokens:
            return max_rate
        corpus_shares = self.overlap.sum(axis=1) / self.n_tokens
        limits = [
            [
                (min(available / share, 1), share)
                for available, share in zip(corpus_shares, shares)
                if share
            ]
        ]
        capacity = least(col("n_tokens") / self.n_tokens / col("share"), lit(1.0))
        # Bucket sources by capacity in steps of 0.001 to limit the number of rows collected.
        buckets = self.sources.filter("share > 0").groupBy(floor(capacity * 1000))
        limits.append(
            [row[1:] for row in buckets.agg(F.min(capacity), F.sum("share")).collect()]
        )
        sizes = effective_sizes = np.array(
            [size for group in limits for size, _ in group], float
        )
        for group in filter(None, limits):
            capacities, weights = np.transpose(group)
            effective_sizes = effective_sizes * (
                (sizes[:, None] <= capacities) @ weights
            )
        feasible_size = sizes.min()
        best_size = sizes[effective_sizes.argmax()] if effective_sizes.any() else 1
        return max_rate * float(
            feasible_size if feasible_size >= best_size / 2 else best_size
        )


@dataclass(frozen=True)
class _SamplingRates:
    """Document sampling rates, stored as an initial rate and each step's momentum and direction."""

    n_domains: int
    start: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def of(
        self, posterior: pa.Array, centroid: pa.Array, residuals: pa.Array
    ) -> np.ndarray:
        """Compute document rates given their source's mean posterior and residual before each step."""
        probs, mean = (
            arrays.matrix_of(values, self.n_domains) for values in (posterior, centroid)
        )
        centred_probs = probs - mean
        residuals = arrays.matrix_of(residuals, len(residuals[0])).T
        rates = prev_rates = np.full(
            len(centred_probs), float(min(self.start, self.max_rate))
        )
        for i, (momentum, direction) in enumerate(self.steps):
            residual = residuals[i] + momentum * (
                residuals[i] - residuals[max(i - 1, 0)]
            )
            updated = (
                rates
                + momentum * (rates - prev_rates)
                - centred_probs @ direction
                - residual
            )
            rates, prev_rates = np.clip(updated, 0, self.max_rate), rates
        return rates


def _fit_sampling_rates(
    features_df: DataFrame,
    stats: _CorpusStats,
    rates: _SamplingRates,
    domain_targets: np.ndarray,
    tolerance: float,
    max_iterations: int,
) -> tuple[_SamplingRates, Lookup]:
    """Return the fitted rates and their source lookup table, which includes domain ``totals``."""
    tokens = col("n_tokens")
    target = col("wanted")
    scale = col("scale")
    domains, centroid, sampled = (
        _array_to_columns(c, len(domain_targets))
        for c in ("domains", "centre", "drawn")
    )
    target_floor = (
        float(domain_targets.sum()) / (len(domain_targets) + stats.n_sources) / 100
    )
    source_residual = col("expected") - target
    # Exclude a source's shortfall at max_rate from the loss so it cannot mask progress on others.
    min_shortfall = greatest(target - tokens * rates.max_rate, lit(0))
    metrics = {
        "totals": _sums(sampled),
        "due_to_sources": _sums([p * source_residual for p in centroid]),
        "loss": zeroifnull(F.sum(scale * (source_residual**2 - min_shortfall**2))),
        "worst": zeroifnull(F.max(F.abs(source_residual))),
        "n_missed": count_if(
            F.abs(source_residual) > tolerance * greatest(target, lit(target_floor))
        ),
    }
    state_cols = "n_tokens", "wanted", "scale", "centre", "misses"
    agg_exprs = [
        _sums(sampled).alias("drawn"),
        *(first(c, True).alias(c) for c in state_cols),
    ]

    def build_source_lookup(df: DataFrame, **extra_metrics: Column) -> Lookup:
        df = compact_partitions(df, stats.n_sources).withColumn(
            "expected", sum(sampled)
        )
        df = df.withColumn(
            "misses", array_append("misses", zeroifnull(source_residual * scale))
        )
        excluded_cols = [
            name for name in df.columns if name not in ("source", "centre", "misses")
        ]
        return Lookup(df, ["source"], excluded_cols, **metrics, **extra_metrics)

    def get_domain_residuals(sources: Lookup) -> np.ndarray:
        return np.array(sources.figures["totals"]) - domain_targets

    def compute_residual_and_loss(sources: Lookup) -> tuple[np.ndarray, float]:
        residual = get_domain_residuals(sources) - sources.figures["due_to_sources"]
        return residual, residual @ preconditioner @ residual + sources.figures["loss"]

    inverse_tokens = 1 / (tokens + _RIDGE * greatest(tokens, target) + 1e-9)
    sources = build_source_lookup(
        stats.sources.withColumn("wanted", col("share") * float(domain_targets.sum()))
        .withColumn("scale", when(target.isNotNull(), inverse_tokens).otherwise(0))
        .withColumn("centre", array(*(count * scale for count in domains)))
        .withColumn(
            "drawn",
            array(*(count * min(rates.start, rates.max_rate) for count in domains)),
        )
        .withColumn("misses", array().cast("array<double>")),
        overlap=_sums([count * p for count in domains for p in centroid]),
    )
    schur_complement = stats.overlap - np.reshape(
        sources.figures["overlap"], stats.overlap.shape
    )
    ridge = _RIDGE * np.maximum(stats.overlap.sum(axis=1), domain_targets) + 1e-9
    preconditioner = np.linalg.inv(schur_complement + np.diag(ridge))
    abs_tolerance = tolerance * np.maximum(domain_targets, target_floor)
    residual, loss = compute_residual_and_loss(sources)
    prev_residual = residual
    n_since_restart = 0
    n_stalled = 0
    while (
        sources.figures["n_missed"]
        or (np.abs(get_domain_residuals(sources)) > abs_tolerance).any()
    ):
        if len(rates.steps) == max_iterations or n_stalled == _PATIENCE:
            max_residual = max(
                np.abs(get_domain_residuals(sources)).max(), sources.figures["worst"]
            )
            log.warning(
                "The mix cannot meet all its targets; one is missed by %d tokens.",
                max_residual,
            )
            break
        momentum = n_since_restart / (n_since_restart + 3)
        direction = preconditioner @ (residual + momentum * (residual - prev_residual))
        rates = replace(rates, steps=(*rates.steps, (momentum, direction)))
        df = _sum_expected_tokens(
            sources.attach(features_df, spread=["n_tokens", "posterior"]), rates
        )
        df = df.unionByName(
            sources.rows.select("source", *state_cols), allowMissingColumns=True
        )
        sources = build_source_lookup(df.groupBy("source").agg(*agg_exprs))
        prev_residual, prev_loss = residual, loss
        residual, loss = compute_residual_and_loss(sources)
        n_stalled = n_stalled + 1 if loss > (1 - _LEAST_GAIN) * prev_loss else 0
        n_since_restart = n_since_restart + 1 if loss < prev_loss else 0
    return rates, sources


def _sum_expected_tokens(features_df: DataFrame, rates: _SamplingRates) -> DataFrame:
    """Pre-aggregate expected tokens per domain (``drawn``) by ``source`` in each Arrow batch."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rate = rates.of(batch["posterior"], batch["centre"], batch["misses"])
            probs = arrays.matrix_of(batch["posterior"], rates.n_domains).T
            expected = probs * (rate * batch["n_tokens"].to_numpy())
            names = (
                batch["source"].field("name").dictionary_encode(null_encoding="encode")
            )
            sums = np.column_stack(
                [np.bincount(names.indices.to_numpy(), tokens) for tokens in expected]
            )
            source = arrays.to_arrow_struct(name=names.dictionary)
            yield pa.record_batch(
                {"source": source, "drawn": arrays.matrix_to_arrow(sums)}
            )

    return features_df.mapInArrow(
        aggregate_batches, "source struct<name: string>, drawn array<double>"
    )
