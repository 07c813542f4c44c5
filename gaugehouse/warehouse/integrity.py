"""Unique, not-null and foreign key constraints, which Parquet files cannot enforce themselves."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from gaugehouse.operators.joins import Lookup
from gaugehouse.operators.observations import enrich
from gaugehouse.operators.readings import FILE_ORDER, STATION_KEY, parse_locations
from gaugehouse.sources.files import StoragePath
from gaugehouse.warehouse.curated import (
    MEASURES,
    METRIC_KEY,
    resolve_staging_location_ids,
)
from gaugehouse.warehouse.side_tables import set_aside

VIOLATIONS_OUTPUT = "integrity_violations.parquet"


@dataclass(frozen=True)
class NotNullConstraint:
    """Requires all of ``columns`` to be non-null."""

    name: str
    columns: Sequence[str]

    def flag(self, df: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
        return df.withColumn(self.name, reduce(or_, map(isnull, self.columns)))


@dataclass(frozen=True)
class UniqueConstraint:
    """Requires ``columns`` to form a unique key.

    Rows with a null key column are exempt, unless that column is listed in ``nulls_equal``.
    """

    name: str
    columns: Sequence[str]
    nulls_equal: Sequence[str] = ()

    def flag(self, df: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
        required_columns = (
            name for name in self.columns if name not in self.nulls_equal
        )
        is_checked = reduce(and_, map(isnotnull, required_columns))
        # Salt the keys of exempt rows so that they match nothing and do not skew the join.
        salt = when(~is_checked, xxhash64(*salt_columns)).alias("scatter")
        keyed_df = df.withColumn("key", struct(*self.columns, salt))
        duplicates_df = (
            keyed_df.filter(is_checked).groupBy("key").count().filter(col("count") > 1)
        )
        lookup = Lookup(duplicates_df.withColumn(self.name, lit(True)), ["key"])
        return lookup.attach(
            keyed_df, "left", spread=salt_columns, counted="count"
        ).drop("key", "count")


@dataclass(frozen=True)
class ForeignKeyConstraint:
    """Requires each row's key to exist in ``known``, a lookup with an ``is_known`` column."""

    name: str
    known: Lookup

    def flag(self, df: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
        joined_df = self.known.attach(df, "left", spread=salt_columns)
        return joined_df.withColumn(self.name, isnull("is_known")).drop("is_known")


@dataclass(frozen=True)
class TableCheck:
    """Validates a table's stored and pending rows against its constraints.

    ``spread`` lists the columns that identify a row, which are used to salt joins.
    ``convert`` maps each pending row to exactly one row with the table's columns.
    """

    table_name: str
    stored: DataFrame
    pending: DataFrame
    rules: Sequence[NotNullConstraint | UniqueConstraint | ForeignKeyConstraint]
    spread: Sequence[str]
    convert: Callable[[DataFrame], DataFrame] = lambda df: df

    def violations(self) -> DataFrame:
        """Return one row per constraint violation, with the offending row as JSON."""
        stored_df = self.stored.withColumn("is_pending", lit(False))
        pending_df = self.convert(self.pending).withColumn("is_pending", lit(True))
        flagged_df = combined_df = stored_df.unionByName(
            pending_df, allowMissingColumns=True
        )
        for rule in self.rules:
            flagged_df = rule.flag(flagged_df, self.spread)
        violated_rules = array(
            *(when(col(rule.name), rule.name) for rule in self.rules)
        )
        return flagged_df.filter(
            reduce(or_, (col(rule.name) for rule in self.rules))
        ).select(
            lit(self.table_name).alias("table_name"),
            explode(array_compact(violated_rules)).alias("rule_name"),
            "is_pending",
            to_json(struct(*combined_df.drop("is_pending").columns)).alias("row"),
        )

    def coverage(self) -> DataFrame:
        """Return one row per constraint, with the number of rows checked."""
        combined_df = self.stored.select().union(self.pending.select())
        return combined_df.agg(count("*").alias("n_rows")).select(
            lit(self.table_name).alias("table_name"),
            explode(lit([rule.name for rule in self.rules])).alias("rule_name"),
            "n_rows",
        )


def build_warehouse_checks(
    locations_df: DataFrame,
    raw_climate_df: DataFrame,
    climate_metrics_df: DataFrame,
    pending_locations_df: DataFrame,
    pending_observations_df: DataFrame,
    staging_df: DataFrame,
) -> list[TableCheck]:
    """Build checks for the three tables, as if the last three inputs were appended uncleaned."""
    known_ids_df = locations_df.select(
        "location_id", lit(True).alias("is_known")
    ).distinct()
    location_fk = ForeignKeyConstraint(
        "location_known", Lookup(known_ids_df, ["location_id"])
    )
    coordinates = ["latitude", "longitude"]

    def convert_to_locations(df: DataFrame) -> DataFrame:
        return parse_locations(df).select(*FILE_ORDER, *locations_df.columns[1:])

    def convert_to_raw(df: DataFrame) -> DataFrame:
        enriched_df = enrich(df, pending_locations_df, locations_df)
        return enriched_df.select(*FILE_ORDER, "location_id", "observed_at")

    def convert_to_metrics(df: DataFrame) -> DataFrame:
        return resolve_staging_location_ids(df, locations_df).select(
            *METRIC_KEY[:-1], *MEASURES, *coordinates
        )

    return [
        TableCheck(
            "locations",
            locations_df,
            pending_locations_df,
            [
                UniqueConstraint("id_unique", ["location_id"]),
                NotNullConstraint("coordinates_filled", coordinates),
                UniqueConstraint("coordinates_unique", coordinates),
                UniqueConstraint("hash_unique", [STATION_KEY]),
            ],
            spread=["location_id", *FILE_ORDER],
            convert=convert_to_locations,
        ),
        TableCheck(
            "raw_climate",
            raw_climate_df,
            pending_observations_df,
            [
                UniqueConstraint("id_unique", ["id"]),
                NotNullConstraint("time_filled", ["observed_at"]),
                location_fk,
            ],
            spread=["id", *FILE_ORDER],
            convert=convert_to_raw,
        ),
        TableCheck(
            "climate_metrics",
            climate_metrics_df,
            staging_df,
            [
                UniqueConstraint("id_unique", ["metric_id"]),
                UniqueConstraint(
                    "key_unique", METRIC_KEY, nulls_equal=["aggregation_window"]
                ),
                location_fk,
            ],
            spread=["metric_id", "period_start", *MEASURES],
            convert=convert_to_metrics,
        ),
    ]


def check_integrity(checks: Sequence[TableCheck], output_dir: StoragePath) -> DataFrame:
    """Write all violations under ``output_dir`` and return the counts per table and constraint."""
    violations_df = reduce(
        DataFrame.unionByName, (check.violations() for check in checks)
    )
    written_df = set_aside(violations_df, output_dir / VIOLATIONS_OUTPUT)
    coverage_df = reduce(DataFrame.unionByName, (check.coverage() for check in checks))
    return (
        coverage_df.unionByName(written_df, allowMissingColumns=True)
        .groupBy("table_name", "rule_name")
        .agg(
            F.max("n_rows").alias("n_rows"),
            count_if(~col("is_pending")).alias("n_stored_violations"),
            count_if("is_pending").alias("n_pending_violations"),
        )
    )
