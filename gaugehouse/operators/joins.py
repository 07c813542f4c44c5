"""Skew-resistant joins between fact rows and a lookup table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from gaugehouse.functions.statistics import sum_counts
from gaugehouse.scratch import checkpoint, checkpoint_with_metrics
from gaugehouse.session import shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.gaugehouse.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 2**20
STREAM_SALT_BUCKETS = 32


class Lookup:
    """A lookup table that is checkpointed and sized once, then joined to facts on ``keys``.

    It is broadcast only if its estimated size is within ``spark.gaugehouse.maxBroadcastBytes``.
    Larger tables use `salted_join`. ``excluded_columns`` remain in `rows` but are left out of the
    size estimate and the join. Additional aggregates in ``metrics`` are evaluated in the same pass
    and exposed as `figures`.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        excluded_columns: Sequence[str] = (),
        **metrics: Column,
    ) -> None:
        n_bytes = sum_counts(
            _estimate_row_bytes(
                [f for f in rows.schema if f.name not in excluded_columns]
            )
        )
        self.keys = list(keys)
        self.rows, self.figures = checkpoint_with_metrics(
            rows, n_bytes=n_bytes, **metrics
        )
        self._joined = (
            self.rows.drop(*excluded_columns) if excluded_columns else self.rows
        )
        broadcast_limit = rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        self.is_small: bool = self.figures["n_bytes"] <= int(broadcast_limit)

    def attach(
        self,
        facts: DataFrame,
        how: str = "inner",
        *,
        spread: Sequence[str],
        counted: str | None = None,
    ) -> DataFrame:
        """Join ``facts`` (the left side) to the lookup table. See `salted_join` for the options."""
        if self.is_small:
            return facts.join(broadcast(self._joined), self.keys, how)
        return salted_join(
            facts, self._joined, self.keys, how, spread=spread, counted=counted
        )


def _estimate_row_bytes(fields: Sequence[StructField]) -> Column:
    """Estimate a row's in-memory size: 8 bytes per field, plus string, binary and nested data."""
    size_exprs = [str(8 * (len(fields) + 1))]
    for field in fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"zeroifnull(octet_length(`{field.name}`))")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(f"zeroifnull(octet_length(to_json(`{field.name}`)))")
    return expr(" + ".join(size_exprs))


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread: Sequence[str],
) -> DataFrame:
    """Join ``facts`` to a single-use `Lookup`."""
    return Lookup(table, keys).attach(facts, how, spread=spread)


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread: Sequence[str],
    counted: str | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting skewed keys across many tasks.

    The salt is a hash of the ``spread`` columns, which should vary within a key, and of the
    partition id, which separates exact duplicates. Only the table rows of salted keys are
    replicated to each salt bucket. If the table already has a column with each key's fact count,
    pass its name as ``counted`` to save a pass over the facts.
    """
    if facts.isStreaming:
        with_salt_count = _add_uniform_salts
    elif counted:
        table, with_salt_count = _salt_skewed_keys(table, keys, counted)
    else:
        key_counts = facts.groupBy(*keys).agg(count("*").alias("n_facts"))
        _, with_salt_count = _salt_skewed_keys(key_counts, keys, "n_facts")
    salt = pmod(xxhash64(*spread, spark_partition_id()), "n_salts")
    salted_facts = with_salt_count(facts).withColumn("salt", salt)
    replicated_table = with_salt_count(table).withColumn(
        "salt", explode(sequence(lit(0), col("n_salts") - 1))
    )
    joined = salted_facts.join(
        replicated_table.drop("n_salts").hint("merge"), [*keys, "salt"], how
    )
    return joined.drop("salt", "n_salts")


def _add_uniform_salts(rows: DataFrame) -> DataFrame:
    """Give every key the same salt count, since a stream's skew cannot be measured up front."""
    return rows.withColumn("n_salts", lit(STREAM_SALT_BUCKETS).cast("long"))


def _salt_skewed_keys(
    key_counts: DataFrame, keys: Sequence[str], count_column: str
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Split keys larger than half an average partition into salt buckets of that size.

    There can be at most twice as many skewed keys as partitions, so they can be broadcast.
    Returns the checkpointed ``key_counts`` and a function that adds ``n_salts`` to a DataFrame.
    """
    key_counts, metrics = checkpoint_with_metrics(
        key_counts, n_facts=sum_counts(count_column)
    )
    bucket_size = max(
        1, metrics["n_facts"] / (2 * shuffle_partitions(key_counts.sparkSession))
    )
    skewed_keys = key_counts.filter(col(count_column) > bucket_size).select(
        struct(*keys).alias("hot_key"),
        ceil(col(count_column) / bucket_size).alias("n_salts"),
    )
    skewed_keys = broadcast(checkpoint(skewed_keys))

    def with_salt_count(rows: DataFrame) -> DataFrame:
        # Struct equality matches null fields, so skewed null keys are salted like any other key.
        joined = rows.join(skewed_keys, struct(*keys) == col("hot_key"), "left")
        return joined.drop("hot_key").fillna({"n_salts": 1})

    return key_counts, with_salt_count
