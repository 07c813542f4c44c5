"""Profile the observation columns of a landing folder and write the summary as one CSV file."""

from __future__ import annotations

import csv
import io
import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugehouse.operators.export_views import unpivot_observations, unpivot_plain_csv
from gaugehouse.operators.profile import profile_cells
from gaugehouse.operators.sampling import FRACTION, SEED, seeded_sample
from gaugehouse.scratch import checkpoint, temporary_folder
from gaugehouse.sources.exports import Exports
from gaugehouse.sources.files import StoragePath

PROFILE_OUTPUT = "column_profile.csv"

# Maps each summary row label to its source column in the profile.
SUMMARY_ROWS = {
    "stat": "column_name",
    "count": "n_values",
    "unique": "n_unique",
    "top": "top_value",
    "freq": "top_count",
}

log = logging.getLogger(__name__)


def run_profile(
    landing: StoragePath,
    output: StoragePath,
    fraction: float = FRACTION,
    seed: int = SEED,
    *,
    plain: bool = False,
) -> DataFrame:
    """Profile a seeded sample of the observation rows, or all rows if ``fraction`` is 1 or more.

    With ``plain``, the rows of the ordinary single-header CSV files are profiled instead. Returns
    one row per column name, and overwrites ``column_profile.csv`` in ``output``.
    """
    with temporary_folder(landing.spark, "profile") as scratch_dir:
        exports = Exports.require(landing, scratch_dir)
        if plain:
            cells = unpivot_plain_csv(exports).withColumn(
                "line_no", col("row_position") + 1
            )
            cells = seeded_sample(cells, fraction, seed).select(
                "column_name", "field_text"
            )
        else:
            if not exports.n_sectioned:
                log.warning(
                    "No export has sections. Single-header files need the plain option."
                )
            sampled_rows = seeded_sample(exports.observation_rows(), fraction, seed)
            cells = unpivot_observations(exports, sampled_rows)
        profile = checkpoint(profile_cells(cells))
    write_summary(profile, output / PROFILE_OUTPUT)
    return profile


def write_summary(profile: DataFrame, output_path: StoragePath) -> None:
    """Write a profile as CSV: a header and four statistic rows, one field per profiled column."""
    column_stats = sorted(profile.collect(), key=lambda row: row.column_name)
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        [label, *(row[stat] for row in column_stats)]
        for label, stat in SUMMARY_ROWS.items()
    )
    output_path.write_text(buffer.getvalue())
    log.info("Wrote the profile of %d columns to %s.", len(column_stats), output_path)
