"""Typed views of the raw table's JSON payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    size,
    try_divide,
)

from gaugehouse.functions.parsing import prevent_filter_pushdown
from gaugehouse.functions.payloads import (
    json_type,
    get_measure,
    get_number_field,
    get_string_field,
    parse_payload,
)
from gaugehouse.functions.statistics import total
from gaugehouse.operators.daily import observation_date
from gaugehouse.operators.ordering import last_per_key

# Maps output column names to the additional numeric payload fields.
NUMERIC_MEMBERS = {
    "relative_humidity": "relative_humidity_2m_pct",
    "wind_speed": "wind_speed_10m_km_h",
    "pm2_5": "pm2.5",
    "utc_offset_seconds": "utc_offset_seconds",
}


def with_measures(raw: DataFrame) -> DataFrame:
    """Parse each payload and add ``members``, ``temperature`` and ``precipitation`` columns."""
    parsed = raw.withColumn(
        "members", prevent_filter_pushdown(parse_payload(col("payload")))
    )
    measures = ("temperature", "precipitation")
    return parsed.withColumns(
        {name: get_measure(col("members"), name) for name in measures}
    )


def parse_payloads(raw: DataFrame) -> DataFrame:
    """Return one typed row per raw row, parsing each payload once regardless of its field names."""
    fields = col("members")
    return with_measures(raw).select(
        "id",
        "location_id",
        "observed_at",
        "temperature",
        "precipitation",
        *(
            get_number_field(fields, field).alias(name)
            for name, field in NUMERIC_MEMBERS.items()
        ),
        get_string_field(fields, "remark").alias("remark"),
        greatest(size(fields), lit(0)).alias("n_members"),
    )


def profile_payload_fields(raw: DataFrame) -> DataFrame:
    """Profile occurrences of each payload field by JSON type to reveal schema drift."""
    fields = raw.select(
        "*", explode(parse_payload(col("payload"))).alias("member_name", "member")
    )
    per_source = fields.groupBy(
        "member_name",
        json_type(col("member")).alias("json_type"),
        "source_file",
        "location_id",
    ).agg(
        count("*").alias("n_rows"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
    )
    return per_source.groupBy("member_name", "json_type").agg(
        F.sum("n_rows").alias("n_rows"),
        count_distinct("source_file").alias("n_files"),
        count_distinct("location_id").alias("n_locations"),
        F.min("first_observed_at").alias("first_observed_at"),
        F.max("last_observed_at").alias("last_observed_at"),
    )


def compute_metrics_from_raw(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute daily metrics from the raw table, with reloaded rows superseding earlier loads.

    As in the ETL, duplicates within a load and overlaps between files are all counted.
    """
    keys = ["source_file", "location_id", "observed_at"]
    loads = with_measures(raw).groupBy(*keys, "created_at")
    loads = loads.agg(
        count("*").alias("n_readings"),
        count("temperature").alias("n_temperatures"),
        F.sum("temperature").alias("temperature"),
        F.sum("precipitation").alias("precipitation"),
    )
    days = last_per_key(loads, keys, ["created_at"]).groupBy(
        "location_id", observation_date()
    )
    days = days.agg(
        F.sum("n_readings").alias("n_readings"),
        try_divide(F.sum("temperature"), F.sum("n_temperatures")).alias(
            "avg_temperature"
        ),
        total("precipitation").alias("total_precipitation"),
    )
    return days.join(locations, "location_id", "left").select(
        "location_id",
        "period_start",
        "latitude",
        "longitude",
        "n_readings",
        "avg_temperature",
        "total_precipitation",
        lit("day").alias("period_level"),
    )
