"""Build training shards from raw documents with five stages of `gaugehouse.llm` operators.

``sf_dir`` is a folder with the tables ``documents``, ``benchmark`` and ``labels``. Each stage
consumes the full output of the previous one, and all but the last preserve their input columns,
including extra ones. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, log1p

from gaugehouse.llm.decontamination import find_contamination
from gaugehouse.llm.frames import pack_columns, read_table, unpack_columns
from gaugehouse.llm.language import LanguageModel
from gaugehouse.llm.near_duplicates import drop_near_duplicates
from gaugehouse.llm.plans import fit_training_mixture
from gaugehouse.llm.sharding import assign_shards, write_shards
from gaugehouse.scratch import create_scratch_folder, stored
from gaugehouse.session import build_session

SHARD_BYTES = 2**25


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a language ID model trained on the corpus's ``lang`` labels.

    Null texts and texts without letters are dropped, as are all rows if none has a ``lang``. An
    individual document's ``lang`` may be null. Duplicate rows are kept or dropped together.
    """
    predictions = LanguageModel.fit(docs).identify(pack_columns(docs, text=col("text")))
    return unpack_columns(predictions.filter(~col("rejected")))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingles, similarity >= 0.8), keeping the lowest id.

    Rows with the same id are deduplicated. Rows with no id or no words never match and are kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item.

    The whole document is dropped, since the text around a test question tends to leak its answer.
    Null and empty texts count as clean. Duplicate rows are kept or dropped together.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    contamination = find_contamination(pack_columns(docs, text=col("text")), benchmark)
    return unpack_columns(contamination.filter("n_hit = 0"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a mostly clean training mixture with rebalanced sources, without replacement.

    The sample is as large as the token counts per domain and source allow. Texts without words are
    dropped, null sources count as one source, and duplicate rows are kept or dropped together.
    """
    inputs = pack_columns(
        docs, **{name: col(name) for name in ("doc_id", "text", "source")}
    )
    # The mixture materialises its input, so blank the packed text to avoid storing it twice.
    inputs = inputs.withColumn("row", col("row").withField("text", lit("")))
    labels = read_table(spark, sf_dir, "labels")
    sampled = fit_training_mixture(inputs, labels, size=None, max_rate=1.0).draw()
    return unpack_columns(sampled, text=col("text"))


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to shards of equal byte size, by language, source and length.

    Adds or overwrites ``size``, ``shard`` and ``slot``. Keeps all rows, even nulls and duplicates.
    """
    return assign_shards(
        docs, ["lang", "source", log1p("n_chars")], target_bytes=SHARD_BYTES
    )


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_targets),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = create_scratch_folder(spark, "corpus")
    for name, stage in PIPELINE_STAGES:
        docs = stored(stage(spark, docs, sf_dir), scratch / name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into training shards.")
    parser.add_argument(
        "tables", help="folder with documents, benchmark and labels as Parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    arguments = parser.parse_args()
    write_shards(run(build_session(), arguments.tables), arguments.output)
