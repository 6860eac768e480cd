"""Resolve store names to companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    lit,
    trim,
    upper,
)

from tillroll.functions.fiscal import extract_cnpj_root
from tillroll.functions.text import all_non_empty
from tillroll.operators.graph import find_connected_components
from tillroll.operators.skew import lookup_join
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import read_table


def resolve_companies(receipts: DataFrame) -> DataFrame:
    """Map store names to companies using connected components over shared CNPJ (tax id) roots."""
    store_name = upper(trim("store")).alias("member")
    cnpj_root = extract_cnpj_root("cnpj").alias("root")
    name_root_pairs = materialize(
        receipts.select(store_name, cnpj_root).where(all_non_empty("member")).distinct()
    )
    # A name without a CNPJ root gets its own synthetic key, which cannot collide with a real root.
    link_key = coalesce("root", concat(lit("only "), "member")).alias("link")
    components = find_connected_components(name_root_pairs.select("member", link_key))
    company_stats = (
        lookup_join(name_root_pairs, components, ["member"])
        .groupBy("group")
        .agg(
            F.min("member").alias("company"),
            count_distinct("member").alias("n_names"),
            count_distinct("root").alias("n_roots"),
        )
    )
    resolved = lookup_join(components.frame, company_stats, ["group"])
    return resolved.select(
        col("member").alias("store_name"), "company", "n_names", "n_roots"
    )


def store_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve store names to companies across spelling variants, renames and acquisitions."""
    return resolve_companies(read_table(spark, data_dir, "receipts"))
