"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`, `labels`
and `benchmark` tables. Its output is written to Parquet and read back as the next stage's `docs`, so losing
an executor only requires recomputing the current stage. Columns not in `COLUMNS` are dropped.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.llm.decontamination import with_benchmark_matches
from latewatch.llm.near_duplicates import drop_near_duplicates
from latewatch.llm.quality import with_quality_scores
from latewatch.llm.queries import (
    QUALITY_THRESHOLD,
    read_documents,
    build_default_benchmark_index,
    build_default_mix_plan,
    fit_default_quality_classifier,
    fit_default_secret_detector,
)
from latewatch.llm.secret_scan import redact_secrets
from latewatch.session import build_session
from latewatch.sources.scratch import working_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold, including null and blank texts. Empty input gives empty output."""
    scored_df = with_quality_scores(docs, fit_default_quality_classifier(spark, sf_dir))
    return scored_df.filter(F.col("score") >= QUALITY_THRESHOLD).select(*COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id from each near-duplicate cluster.

    Null and empty texts form a single cluster. Rows without an id are all kept. Empty input gives empty output.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept. Empty input gives empty output."""
    matched_df = with_benchmark_matches(
        docs, build_default_benchmark_index(spark, sf_dir)
    )
    return matched_df.filter(~F.col("contaminated")).select(*COLUMNS)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`, without dropping any rows.

    Null texts stay null. Empty input gives empty output.
    """
    redacted_df = redact_secrets(
        docs.select(*COLUMNS), fit_default_secret_detector(docs)
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target weight. `epoch` numbers the copies.

    Rows without a source are grouped as the last source. Null and empty texts count as zero words toward a target.
    Duplicate rows are included or excluded together. Empty input gives empty output.
    """
    return build_default_mix_plan(docs).mix(docs.select(*COLUMNS))


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secrets", redact),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from `documents`. Intermediate tables are stored in the session's checkpoint directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = working_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description="Clean a corpus and mix it for training.")
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the mix as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
