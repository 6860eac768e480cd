"""Test keyword, filter and saved search matching with and without broadcast lookups."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, to_tuples
from tillroll.functions.vocabulary import VOCABULARY
from tillroll.operators.classify import classify, classify_natively, build_keyword_table
from tillroll.operators.skew import BROADCAST_SETTING
from tillroll.plans.lookups.searches import summarize_searches
from tillroll.sources.tables import inline_table, read_tables

# Expected output of the built-in rule, including known misclassifications: LUVA LATEX is a glove.
BUILT_IN_TYPES = {
    "Vegetable": ["MOLHO DE TOMATE", "BATATA PALHA"],
    "Meat": ["LINGUIÇA TOSCANA", "CARNE MOIDA", "GUISADO BOV"],
    "Dairy": ["PAODEQUEIJO CONG", "LEITE COCO", "IOGURTE MORANGO"],
    "Beverage": [
        "BOLACHA MARIA",
        "SALSICHA HOT DOG",
        "SUCO DE UVA",
        "CHA DE MACA",
        "AGUA MINERAL",
    ],
    "Seasoning": ["SALADA PRONTA", "CATCHUP", "SAL GROSSO"],
    "Grain": ["FEIJ.PTO 1KG", "ARROZ BRANCO", "MASSA LASANHA", "PAO FRANCES"],
    "Snack": ["CHOCOLATE BARRA"],
    "Fruit": ["MACARRAO ESPAG", "LUVA LATEX", "MAMÃO FORMOSA", "x" * 50_000 + "kiwi"],
    "Non-food": [
        "CREME DE LEITE 200G",
        "GELATINA MORANGO",
        "CERVEJA ANTARTICA",
        "VELAS",
        "LINGUICA TOSCANA",
        "MAMAO FORMOSA",
        "FEIJXPTO",
        "ÁGUA MINERAL",
        "XYZ",
        "",
        None,
    ],
}


def reference_food_class(description: str | None) -> tuple[str, str]:
    lowercased = (description or "").lower()
    matches = [
        category
        for category, keywords in VOCABULARY.items()
        for keyword in keywords
        if keyword in lowercased
    ]
    food_type = matches[0] if matches else "Non-food"
    return "No" if food_type == "Non-food" else "Yes", food_type


def test_built_in_vocabulary_as_expression_and_as_table(spark):
    expected = [
        (description, "No" if food_type == "Non-food" else "Yes", food_type)
        for food_type, descriptions in BUILT_IN_TYPES.items()
        for description in descriptions
    ]
    items_df = inline_table(spark, [row[:1] for row in expected], "ds_item string")
    assert_same_rows(classify_natively(items_df), expected)
    assert_same_rows(classify(items_df), expected)


@pytest.mark.parametrize(
    "vocabulary, types",
    [
        ({}, ["Non-food"] * 3),
        ({"Meat": ["b"], "Fruit": [""]}, ["Non-food", "Fruit", "Meat"]),
    ],
)
@pytest.mark.parametrize("max_bytes", [2**20, -1])
def test_classify_handles_empty_vocabulary_and_empty_keyword(
    spark, configure, vocabulary, types, max_bytes
):
    configure(BROADCAST_SETTING, max_bytes)
    items_df = inline_table(spark, [(None,), ("",), ("AB",)], "ds_item string")
    classified_df = classify(items_df, build_keyword_table(spark, vocabulary)).drop(
        "is_food"
    )
    assert_same_rows(classified_df, zip([None, "", "AB"], types))


@pytest.mark.parametrize("max_bytes", [2**20, 0])
def test_saved_searches_scan_purchases_once(spark, configure, small_dir, max_bytes):
    configure(BROADCAST_SETTING, max_bytes)
    purchases_df, searches_df = read_tables(
        spark, small_dir, "purchases", "saved_searches"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    summarize_searches(
        purchases_df.mapInArrow(count_rows, purchases_df.schema), searches_df
    ).collect()
    assert rows_read.value == purchases_df.count()
