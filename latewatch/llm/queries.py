"""Run the operators with production settings on a directory of Parquet tables named `<table>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.functions.basics import lookup_constant
from latewatch.llm.chat import format_conversations
from latewatch.llm.decontamination import (
    Benchmark,
    ShardedBenchmark,
    to_completion_items,
    index_benchmark,
    with_benchmark_matches,
)
from latewatch.llm.extraction import fit_block_labeller, with_main_text
from latewatch.llm.joins import make_lookup_join
from latewatch.llm.learning import is_held_out
from latewatch.llm.mixing import (
    MixPlan,
    compute_document_sizes,
    plan_mix,
    compute_source_sizes,
    water_fill,
)
from latewatch.llm.near_duplicates import cluster_near_duplicates
from latewatch.llm.page_layouts import generate_synthetic_pages
from latewatch.llm.quality import (
    KnnClassifier,
    fit_quality_classifier,
    with_quality_scores,
)
from latewatch.llm.secret_examples import generate_synthetic_findings
from latewatch.llm.secret_patterns import BASE_KINDS, KINDS
from latewatch.llm.secret_scan import (
    SecretDetector,
    fit_secret_detector,
    with_secret_findings,
)
from latewatch.llm.sharding import content_key, plan_shards, record_size
from latewatch.llm.token_counts import Vocabulary, length_histogram
from latewatch.llm.toxicity import fit_toxicity_model, with_toxicity_scores
from latewatch.llm.vector_codes import fit_codebooks, with_pq_codes
from latewatch.operators.ordered import running
from latewatch.sources.scratch import materialize
from latewatch.sources.tables import repartition_for_parsing, table_path

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET_RATIO = 1.5
MAX_EPOCHS = 2

N_SHARDS = 40


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(read_table(spark, data_dir, "documents"))


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Read `label_column` from the labels table as `label`, excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out(F.col("doc_id"))).select(
        "doc_id", F.col(label_column).alias("label")
    )


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", predicted
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity after normalizing obfuscated text."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity_model(docs, read_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(with_toxicity_scores(docs, model), TOXICITY_THRESHOLD)


def fit_default_quality_classifier(spark: SparkSession, data_dir: str) -> KnnClassifier:
    return fit_quality_classifier(
        read_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir, "quality"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality with a k-nearest-neighbours classifier."""
    scored_df = with_quality_scores(
        read_documents(spark, data_dir), fit_default_quality_classifier(spark, data_dir)
    )
    return _select_predictions(scored_df, QUALITY_THRESHOLD)


def build_default_benchmark_index(
    spark: SparkSession, data_dir: str
) -> Benchmark | ShardedBenchmark:
    return index_benchmark(
        to_completion_items(read_table(spark, data_dir, "benchmark"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matches."""
    matched_df = with_benchmark_matches(
        read_documents(spark, data_dir), build_default_benchmark_index(spark, data_dir)
    )
    return matched_df.select(
        "doc_id", "contaminated", F.size("matches").alias("n_matches"), "matches"
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document token lengths, with totals, quantile shares and tokens retained at each limit."""
    return length_histogram(read_documents(spark, data_dir), Vocabulary())


def build_default_mix_plan(docs: DataFrame) -> MixPlan:
    """Plan a source mix with a budget of `MIX_BUDGET_RATIO` times the total word count.

    `SOURCE_WEIGHTS` are assigned round-robin to the sources, sorted by code point with nulls last.
    """
    doc_sizes = compute_document_sizes(docs)
    sources = compute_source_sizes(doc_sizes).withColumn(
        "is_unnamed", F.col("source").isNull()
    )
    ranked_df = running(sources, [], ["is_unnamed", "source"], {"sources": F.lit(1)})
    weighted_df = ranked_df.withColumn(
        "weight",
        lookup_constant(SOURCE_WEIGHTS, F.col("sources_before") % len(SOURCE_WEIGHTS)),
    )
    total_size = doc_sizes.agg(F.sum("size")).first()[0] or 0
    return plan_mix(
        doc_sizes, water_fill(weighted_df, MIX_BUDGET_RATIO * total_size, MAX_EPOCHS)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words allocated to each document by the default mix plan."""
    return build_default_mix_plan(read_documents(spark, data_dir)).allocations()


def fit_default_secret_detector(docs: DataFrame) -> SecretDetector:
    return fit_secret_detector(generate_synthetic_findings(docs))


def _format_findings(findings: Column) -> Column:
    """Format each finding's full match as `kind:start:end`, comma-separated and sorted by start offset and kind."""

    def to_sortable_struct(finding: Column) -> Column:
        start = finding["start"] - finding["lead"]
        kind_rank = F.array_position(F.lit(list(KINDS)), finding["kind"])
        return F.struct(
            start,
            kind_rank,
            F.concat_ws(":", finding["kind"], start, finding["end"]).alias("text"),
        )

    return F.array_join(
        F.sort_array(F.transform(findings, to_sortable_struct))["text"], ","
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as `kind:start:end`, with counts and a SHA-256 digest of the base findings.

    The span of an assignment runs from its name to the end of its value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    docs = read_documents(spark, data_dir)
    return with_secret_findings(docs, fit_default_secret_detector(docs)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(_format_findings(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        _format_findings(F.col("findings")).alias("spans"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML after applying the minimum-cost role repair."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(read_documents(spark, data_dir)).drop("n_rows")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = repartition_for_parsing(read_table(spark, data_dir, "pages"))
    extracted_df = with_main_text(
        pages, fit_block_labeller(generate_synthetic_pages(pages))
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size. Text is read once and never shuffled.

    `law` names the balancing criterion. `grown_shard` is null because it only applies to purely ID-based sharding.
    """
    text = F.coalesce("text", F.lit(""))
    metadata_cols = {
        "size": record_size(text),
        "text_crc32": F.crc32(text.cast("binary")),
        "key": content_key(text),
    }
    records = materialize(
        read_table(spark, data_dir, "documents")
        .withColumns(metadata_cols)
        .select("doc_id", *metadata_cols)
    )
    sharded_df = plan_shards(records, N_SHARDS, F.col("key"), F.col("size")).with_slots(
        records
    )
    result_df = sharded_df.withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    )
    return result_df.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's four-byte PQ code, its quantization error and the total error for its label."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(embeddings)
    # Wrap the label in a struct to make the join key null-safe.
    encoded_df = with_pq_codes(embeddings, codebooks).select(
        "vec_id", "code", "error", F.struct("label").alias("label_key")
    )
    encoded_df = materialize(encoded_df.filter(F.isnotnull("code")))
    label_errors = materialize(
        encoded_df.groupBy("label_key").agg(F.try_sum("error").alias("label_error"))
    )
    return make_lookup_join(label_errors)(encoded_df, ["label_key"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )
