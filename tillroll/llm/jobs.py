"""Jobs that run the corpus operators with production settings on the tables in a data folder.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tillroll.llm.decontamination import find_benchmark_items
from tillroll.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from tillroll.llm.personal_data import find_personal_data
from tillroll.llm.quality import score_quality, train_quality
from tillroll.llm.simhash import find_near_duplicate_groups
from tillroll.llm.spot_signatures import match_fingerprints, spot_signatures
from tillroll.llm.token_store import write_token_store
from tillroll.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from tillroll.llm.training import in_fold, majority_vote_labels
from tillroll.llm.url_filter import RULES_SCHEMA, apply_url_rules
from tillroll.llm.warc import read_archive, write_archive
from tillroll.sources.folders import get_output_path
from tillroll.sources.splits import repartition_small_scan
from tillroll.sources.tables import inline_table

TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 2
# (number of folds, index of the held-out fold)
QUALITY_FOLD, TOXICITY_FOLD = (5, 0), (4, 2)
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
COUNTED_KINDS = ("email", "ip", "card", "phone")
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read it back and return per-document metadata."""
    return publish_token_ids(corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with one of five folds held out, then score every document."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = in_fold(*QUALITY_FOLD)
    labels = majority_vote_labels(
        corpus_table(spark, data_dir, "labels").where(~held_out), "quality"
    )
    scored_df = score_quality(repartition_small_scan(docs), train_quality(docs, labels))
    return _select_predictions(scored_df, held_out, MIN_QUALITY)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return per-record metadata."""
    path = _unique_output_path(spark, "warc")
    write_archive(corpus_table(spark, data_dir, "pages"), path)
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    return read_archive(spark, path).select(*columns)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PII spans in every document and count the four most common kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_personal_data(
        repartition_small_scan(corpus_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with one of four folds held out, then score every document."""
    docs = corpus_table(spark, data_dir, "documents")
    model = build_toxicity_model(docs, corpus_table(spark, data_dir, "labels"))
    return _select_predictions(
        score_toxicity(repartition_small_scan(docs), model),
        in_fold(*TOXICITY_FOLD),
        THRESHOLD,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the weighted source mix samples from each document."""
    report_df = plan_weighted_mix(corpus_table(spark, data_dir, "documents")).report()
    return report_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        repartition_small_scan(corpus_table(spark, data_dir, "documents"))
    )
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, maximum containment and benchmark matches."""
    docs, benchmark = (
        corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_items(repartition_small_scan(docs), benchmark).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("bigint").alias("n_items"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
    )


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first of its near duplicates, using spot signatures."""
    docs = repartition_small_scan(corpus_table(spark, data_dir, "documents"))
    return match_fingerprints(
        docs.select("doc_id", spot_signatures("text").alias("signatures"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL. Pages that match no rule are allowed."""
    rules_df = inline_table(spark, URL_RULES, RULES_SCHEMA)
    verdicts_df = apply_url_rules(
        corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules_df
    )
    return verdicts_df.drop("url")


def build_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on all but the held-out fold. Negative labels are only used to estimate the prior."""
    is_train = ~in_fold(*TOXICITY_FOLD)
    train_labels = majority_vote_labels(labels.where(is_train), "toxic")
    prior = train_labels.agg(avg("label")).first()[0] or 0.0
    return train_toxicity(
        docs.where(is_train), train_labels.where(col("label") == 1), prior
    )


def plan_weighted_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix the size of the corpus, assigning ``SOURCE_WEIGHTS`` to sources round-robin."""
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def publish_token_ids(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write a new token store to the output folder; return document offsets, lengths and checksums.

    The tokenizer file is read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_store = write_token_store(
        docs, _unique_output_path(spark, "tokens"), tokenizer_path, END_ID
    )
    n_tokens = (length("ids") / 4).cast("bigint").alias("n_tokens")
    checksum = crc32("ids").alias("ids_crc32")
    return token_store.read(spark).select("doc_id", "start", n_tokens, checksum)


def _unique_output_path(spark: SparkSession, name: str) -> str:
    return get_output_path(spark, f"corpus/{name}-{uuid.uuid4().hex}")


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)
