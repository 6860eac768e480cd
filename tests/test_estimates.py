"""Tests for approximation, sampling and ML jobs against exact results and held-out data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.compare import assert_same_rows, read_records, run_duckdb_sql, to_tuples
from tests.odd_tables import build_keyword_rows, write_tables
from tillroll.operators.bayes import DescriptionModel
from tillroll.plans.baskets.completion import basket_completion
from tillroll.plans.baskets.trips import basket_segments, segment_baskets
from tillroll.plans.learning.food_types import (
    food_type_cross_validation,
    learned_food_type,
)
from tillroll.plans.sketches import summaries
from tillroll.plans.spend.forecast import category_spend_forecast
from tillroll.sources.tables import inline_table, read_table
from tillroll.sql_forms import get_sql_query


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_line_items(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against ``lines``, a CTE of classified purchases, and return the rows."""
    return to_tuples(
        run_duckdb_sql(
            f"WITH lines AS ({get_sql_query('classified_lines')}) {query}", data_dir
        )
    )


def assert_finds_heavy_hitters(
    heavy_hitters: list[tuple], exact_counts: Counter
) -> None:
    total = exact_counts.total()
    assert {text for text, n in exact_counts.items() if n >= 0.002 * total} <= {
        row[0] for row in heavy_hitters
    }
    for text, estimate, total_lines in heavy_hitters:
        assert total_lines == total and exact_counts[text] >= 0.001 * total
        assert abs(estimate - exact_counts[text]) <= 0.001 * total


def test_finds_heavy_hitters_followed_by_many_rare_values(spark):
    counts = Counter(
        {"often": 410, "seldom": 190} | {str(n): 1 for n in range(200_000)}
    )
    line_items_df = inline_table(
        spark, [(text,) for text in counts.elements()], "ds_item string"
    )
    assert_finds_heavy_hitters(
        to_tuples(summaries.find_heavy_hitters(line_items_df)), counts
    )


def test_predicted_food_types_match_training_labels(spark, medium_dir):
    predictions = {
        row[0]: row[2] for row in to_tuples(learned_food_type(spark, medium_dir))
    }
    labels = [
        row
        for row in read_records(medium_dir, "item_labels")
        if row["food_type"] is not None
    ]
    matched_labels = [row for row in labels if row["description"] in predictions]
    assert (
        np.mean(
            [
                predictions[row["description"]] == row["food_type"]
                for row in matched_labels
            ]
        )
        >= 0.85
    )


def test_last_word_of_long_text_affects_prediction(spark):
    examples = [("LEITE", "Dairy"), ("ARROZ", "Grain"), ("ARROZ", "Grain")]
    model = DescriptionModel.train(
        inline_table(spark, examples, "text string, label string")
    )
    filler = "unknown " * 100_000
    texts_df = inline_table(
        spark, [(0, filler), (1, f"{filler}leite")], "id int, text string"
    )
    assert_same_rows(
        model.predict(texts_df).select("id", "prediction"), [(0, "Grain"), (1, "Dairy")]
    )


def test_cross_validated_accuracy(spark, medium_dir):
    results = food_type_cross_validation(spark, medium_dir).collect()
    labels = {row["label_id"]: row for row in read_records(medium_dir, "item_labels")}
    valid_label_ids = [
        label_id for label_id, row in labels.items() if None not in row.values()
    ]
    assert sorted(row.label_id for row in results) == sorted(valid_label_ids)
    folds = {
        (labels[row.label_id]["description"].lower().strip(" "), row.fold)
        for row in results
    }
    assert len(folds) == len(dict(folds))
    assert all(
        0.13 < n / len(results) < 0.27
        for n in Counter(row.fold for row in results).values()
    )
    assert np.mean([row.predicted_type == row.label_type for row in results]) >= 0.7


def test_basket_segments(spark, medium_dir):
    baskets = defaultdict(Counter)
    for basket_key, food_type in query_line_items(
        medium_dir, "SELECT (store, purchased_at), food_type FROM lines"
    ):
        if None not in basket_key:
            baskets[basket_key][food_type] += 1
    results = basket_segments(spark, medium_dir).collect()
    assert_same_rows(
        [row[:3] for row in results],
        [(*key, counts.total()) for key, counts in baskets.items()],
    )

    food_types = sorted({name for basket in baskets.values() for name in basket})
    points = np.array(
        [[baskets[row[:2]][name] / row[2] for name in food_types] for row in results]
    )
    segments = np.array([row.segment for row in results])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(results)), segments]
    assert [row.distance for row in results] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    assert (assigned_distances**2).sum() <= 0.55 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_handles_fewer_distinct_profiles_than_segments(spark):
    rows = [(n, {n % 2: 1.0}) for n in range(9)]
    results = to_tuples(
        segment_baskets(inline_table(spark, rows, "n int, profile map<int,double>"))
    )
    assert (
        len({(n % 2, segment) for n, segment, _ in results})
        == len({row[1] for row in results})
        == 2
    )
    assert {distance for _, _, distance in results} == {0.0}


def test_handles_high_cardinality_food_types(spark, tmp_path):
    names = [f"k{n:03}" for n in range(300)]
    examples = [
        (f"{name} {size}", name.upper()) for name in names for size in "abcdefgh"
    ]
    data_dir = write_tables(
        tmp_path,
        food_keywords=build_keyword_rows([(name, name.upper()) for name in names]),
        item_labels=[(label_id, *row) for label_id, row in enumerate(examples)],
        purchases=[
            ("1", name, 1.0, "UN", 1.0, 1.0, name, datetime(2024, 1, 1))
            for name in names
        ],
    )
    predictions_df = learned_food_type(spark, data_dir).select(
        "ds_item", "predicted_type"
    )
    assert_same_rows(predictions_df, [(name, name.upper()) for name in names])
    cv_results = food_type_cross_validation(spark, data_dir).collect()
    assert np.mean([row.predicted_type == row.label_type for row in cv_results]) > 0.99

    baskets = basket_segments(spark, data_dir).collect()
    segment_sizes = Counter(row.segment for row in baskets)
    expected = [(1 - 1 / segment_sizes[row.segment]) ** 0.5 for row in baskets]
    assert len(baskets) == 300 and [row.distance for row in baskets] == pytest.approx(
        expected
    )


def test_forecast_beats_historical_mean_baseline(spark, large_dir):
    query = "SELECT (food_type, purchase_day), round(sum(spent), 2)::DOUBLE FROM lines"
    daily_spend = defaultdict(
        float, query_line_items(large_dir, f"{query} GROUP BY food_type, purchase_day")
    )
    forecasts = category_spend_forecast(spark, large_dir).collect()
    last_day = max(day for _, day in daily_spend if day)
    days = [last_day - timedelta(n) for n in range(56)]
    food_types = {name for name, _ in daily_spend}
    expected = [
        (name, day, daily_spend[name, day]) for name in food_types for day in days[:28]
    ]
    assert_same_rows([row[:3] for row in forecasts], expected)
    baseline_means = [
        np.mean([daily_spend[row.food_type, day] for day in days[28:]])
        for row in forecasts
    ]
    forecast_error = sum(abs(row.forecast - row.spend) for row in forecasts)
    assert forecast_error < sum(
        abs(mean - row.spend) for mean, row in zip(baseline_means, forecasts)
    )


def split_train_test_baskets(data_dir: str) -> tuple[Counter, dict[tuple, set[str]]]:
    baskets = defaultdict(set)
    for row in read_records(data_dir, "purchases"):
        if row["ds_item"] and None not in (row["store"], row["purchased_at"]):
            baskets[row["store"], row["purchased_at"]].add(row["ds_item"])
    cutoff_date = max(purchased_at for _, purchased_at in baskets).date().replace(day=1)
    test_baskets = {
        key: items for key, items in baskets.items() if key[1].date() >= cutoff_date
    }
    train_counts = Counter(
        item
        for key, items in baskets.items()
        if key not in test_baskets
        for item in items
    )
    return train_counts, {
        key: items for key, items in test_baskets.items() if len(items) > 1
    }


def test_suggestions_beat_popularity_baseline(spark, large_dir):
    train_counts, test_baskets = split_train_test_baskets(large_dir)
    popular_items = [item for item, _ in train_counts.most_common(1000)]
    baseline_hits = 0
    for items in test_baskets.values():
        visible_items = items - {max(items)}
        baseline_hits += (
            max(items)
            in [item for item in popular_items if item not in visible_items][:5]
        )
    assert basket_completion(spark, large_dir).where("hit").count() > baseline_hits
