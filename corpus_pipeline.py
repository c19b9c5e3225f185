"""Build shuffled training shards from raw documents: ``python corpus_pipeline.py DATA SHARDS``.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result is
checkpointed to Parquet, so losing an executor never recomputes more than one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from mobility.llm import decontamination, jobs, mixing, sharding, simhash, toxicity
from mobility.session import build_session
from mobility.sources.warehouse import Warehouse


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the ``sf_dir`` labels. No-op without labels."""
    return toxicity.drop_toxic(docs, jobs.train_severity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target.

    Upsampling produces identical rows. Sources with no words are dropped.
    """
    return mixing.resample_corpus(docs, jobs.compute_mixing_rates(docs))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (shard, slot) pair to every row, including duplicates."""
    return sharding.assign_shards(docs, jobs.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(
    spark: SparkSession, sf_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives an empty result.

    Stage outputs are saved to ``warehouse_dir``, which defaults to the shared scratch directory.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    docs = jobs.read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = warehouse.save(name, stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("shards_dir", help="a new folder for the shards")
    parser.add_argument("--warehouse-dir", help="keep the result of each stage here")
    args = parser.parse_args(argv)
    shards_df = run(build_session(), args.data_dir, args.warehouse_dir)
    sharding.write_shards(shards_df, args.shards_dir)


if __name__ == "__main__":
    main()
