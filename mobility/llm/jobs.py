"""Jobs that run each corpus operator on a data directory and return one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    transform,
    when,
)

from mobility.llm import (
    decontamination,
    licenses,
    mixing,
    pii,
    quality,
    repeats,
    sharding,
    simhash,
    toxicity,
)
from mobility.llm.columns import text_bytes
from mobility.llm.pii_examples import generate_synthetic_examples
from mobility.session import materialize
from mobility.sources.inputs import InputTables

PASSAGE_WORDS = 51
SHARDS = 8
SOURCE_WEIGHTS = (1, 2, 3)
TOXIC_GRADES = 3


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(InputTables(spark, data_dir).path(table))


def train_severity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Train the toxicity model using the ``labels`` table in ``data_dir``."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    return toxicity.train(
        read_table(spark, data_dir), labels, toxic_grades=TOXIC_GRADES
    )


def compute_mixing_rates(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Compute sampling rates that split the corpus size among sources by cyclic weights 1, 2, 3."""
    sources = mixing.compute_source_sizes(docs, size)
    return mixing.compute_sampling_rates(
        mixing.with_cyclic_weights(sources, SOURCE_WEIGHTS)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of regex PII matches, plus all spans as ``kind:start:end``."""

    def format_spans(col_name: str) -> Column:
        formatted = transform(
            col_name, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    tagged = pii.find_personal_data(
        read_table(spark, data_dir), pii.train(generate_synthetic_examples(spark))
    )
    return tagged.withColumn(
        "exact", expr("filter(personal_data, s -> s.by_pattern)")
    ).select(
        "doc_id",
        *[
            expr(f"bigint(size(filter(exact, s -> s.kind = '{kind}'))) AS n_{kind}")
            for kind in pii.PATTERNS
        ],
        sha2(format_spans("exact"), 256).alias("base_sha256"),
        format_spans("personal_data").alias("spans"),
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 3), toxicity probability and toxic flag."""
    scored = toxicity.score(
        read_table(spark, data_dir), train_severity_model(spark, data_dir)
    )
    return scored.select("doc_id", "severity", "p_toxic", "toxic")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the overlap positions."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(docs, benchmark).drop("text")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shards are balanced by row count."""
    doc_metadata = read_table(spark, data_dir).select(
        "doc_id",
        (length(text_bytes()).cast("long") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    sharded = sharding.assign_shards(doc_metadata, SHARDS)
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and its near-duplicate group's minimum ID."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics on duplicate substrings of 400+ bytes and a digest of the remaining text.

    ``n_repeated_words`` counts the words in duplicate passages of over 50 words, removed or not.
    """
    n_bytes = length(text_bytes()).cast("long")
    return repeats.remove_repeats(
        read_table(spark, data_dir), min_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        expr("aggregate(repeated_word_spans, 0L, (n, s) -> n + s.end - s.start)").alias(
            "n_repeated_words"
        ),
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, outlier distance and quality filter result."""
    return quality.evaluate_quality(read_table(spark, data_dir)).drop("document")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mentions and labels. Templates score 1, mentions 0.5."""

    def format_labels(col_name: str) -> Column:
        return array_join(sort_array(array_distinct(col_name)), ",")

    scanned = licenses.scan_licenses(read_table(spark, data_dir))
    scores = transform(
        "licenses", lambda match: when(match["is_mention"], 0.5).otherwise(1.0)
    )
    mentions = F.filter("licenses", lambda match: match["is_mention"])
    return scanned.withColumn("mentions", mentions).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        array_min("mentions.first_word").alias("first_word"),
        array_max("mentions.first_word").alias("last_word"),
        format_labels("mentions.label").alias("base_labels"),
        format_labels("licenses.label").alias("labels"),
        coalesce(array_max(scores), lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    doc_sizes = materialize(
        read_table(spark, data_dir).select(
            "doc_id", "source", mixing.word_count().alias("size")
        )
    )
    copy_counts = mixing.with_copy_counts(
        doc_sizes, compute_mixing_rates(doc_sizes, col("size"))
    )
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "copies"
    )
