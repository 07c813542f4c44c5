"""Size-limited sampling of untruncated, labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from gaugehouse.llm.frames import uniform
from gaugehouse.operators.joins import lookup_join
from gaugehouse.scratch import checkpoint, checkpoint_with_metrics


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the rows and bytes of text collected to the driver for training."""

    max_rows: int = 4000
    max_bytes: int = 12 * 2**20


def is_held_out(doc_id: Column, n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the ID string maps to ``fold``. Null IDs are never held out."""
    return (crc32(doc_id.cast("string").cast("binary")) % n_folds).eqNullSafe(fold)


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: Column,
    limits: SampleLimits = SampleLimits(),
) -> DataFrame:
    """Return ``text`` and ``label`` for a bounded, deterministic sample of labelled documents.

    The sampled labels are broadcast, so only IDs are shuffled and never the text.
    """
    valid_labels = labels.select("doc_id", label.alias("label")).dropna().distinct()
    valid_labels, metrics = checkpoint_with_metrics(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi"),
        count=count("*"),
    )
    random_rank = uniform("doc_id", "label") * metrics["count"]
    sampled_labels = checkpoint(
        _take_lowest_ranked(valid_labels, random_rank, limits.max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )


def collect_sample(
    examples: DataFrame, limits: SampleLimits, *, balanced: bool = False
) -> pa.Table:
    """Collect distinct (text, label) pairs within ``limits``, in a reproducible random order.

    Unlabelled rows are dropped and null text becomes an empty string. Texts that exceed the
    remaining byte budget are skipped, never truncated. If ``balanced``, labels are sampled equally
    as far as their counts allow, so rare classes are represented.
    """
    rows = examples.dropna(subset="label").select(
        coalesce(col("text").cast("string"), lit("")).alias("text"), "label"
    )
    rows = rows.withColumn("key", xxhash64("text", "label"))
    sizes = rows.select(
        "key", "label", octet_length("text").alias("n_bytes")
    ).distinct()
    sizes, metrics = checkpoint_with_metrics(sizes, count=count("*"))
    if balanced:
        sizes = lookup_join(
            sizes, sizes.groupBy("label").count(), ["label"], spread=["key"]
        )
    else:
        sizes = sizes.withColumn("count", lit(metrics["count"]))
    keys, remaining_bytes = [], limits.max_bytes
    for row in _take_lowest_ranked(
        sizes, uniform("key") * col("count"), limits.max_rows
    ).collect():
        if row.n_bytes <= remaining_bytes:
            keys.append(row.key)
            remaining_bytes -= row.n_bytes
    sampled_keys = examples.sparkSession.createDataFrame(
        pa.table({"key": pa.array(keys, pa.int64())})
    )
    sample = rows.join(broadcast(sampled_keys), "key").distinct()
    return sample.toArrow().sort_by("key").select(["text", "label"])


def _take_lowest_ranked(df: DataFrame, random_rank: Column, limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``random_rank``, a random value up to the stratum size.

    Rows ranked far above the limit are filtered out first, keeping the merge small at any scale.
    """
    return (
        df.filter(random_rank < 2 * limit + 100)
        .orderBy(random_rank, *df.columns)
        .limit(limit)
    )
