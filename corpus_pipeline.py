"""Convert raw documents to training token ids: filter, deduplicate, decontaminate, mix, tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages but the last return rows of ``docs`` unchanged, including any extra columns. Every stage
treats null text as empty, processes rows with null or duplicate ids like any other document, and
returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.jobs import (
    corpus_table,
    publish_token_ids,
    build_toxicity_model,
    plan_weighted_mix,
)
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.llm.toxicity import drop_toxic
from tillroll.sources.folders import (
    remove_own_folder,
    create_scratch_folder,
    scratch_scope,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on ``docs`` and confirmed toxic examples, then drop flagged documents."""
    return drop_toxic(
        docs, build_toxicity_model(docs, corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash near-duplicate group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source's share of words matches its weight."""
    return plan_weighted_mix(docs).documents()


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store, including duplicates, and read it back to summarize each document."""
    return publish_token_ids(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = corpus_table(spark, sf_dir, "documents")
    previous_dir = None
    for _, stage in STAGES:
        output_dir = create_scratch_folder(spark)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.mode("append").parquet(output_dir)
        if previous_dir is not None:
            remove_own_folder(spark, previous_dir)
        docs = spark.read.schema(result.schema).parquet(output_dir)
        previous_dir = output_dir
    return docs
