"""Evaluate models on held-out rows and check for data leakage."""

import math
from datetime import UTC, date, datetime

import numpy as np
import pandas as pd
import pytest

from gondola.operators.clustering import k_means
from gondola.plans import models
from gondola.plans.catalog.sql import LATEST_RECORDS
from gondola.plans.prices.sql import WITH_PRICES
from tests.support.rows import assert_same_rows, collect_rows, run_sql, read_table_rows
from tests.support.tables import append_rows, create_df

parametrize_all_datasets = pytest.mark.parametrize(
    "dataset", ["sample", "awkward", "empty"]
)
parametrize_sample_dataset = pytest.mark.parametrize("dataset", ["sample"])

# Job name -> (prediction column, validator for a single prediction, reference SQL for all other columns).
MODEL_OUTPUT_SPECS = {
    "card_category_classifier": (
        "predicted",
        lambda label: label is not None,
        """SELECT titulo,
            arg_max(categoria_nivel_2, card_id) FILTER (categoria_nivel_1 IS DISTINCT FROM 'Ofertas') AS label,
            if(label IS NULL, 'unlabelled', if(min(card_id) % 5 = 0, 'test', 'train')) AS data_split
        FROM product_cards WHERE titulo != '' GROUP BY titulo""",
    ),
    "product_match_model": (
        "match_probability",
        lambda probability: 0 <= probability <= 1,
        """SELECT pair_id, is_match,
            if(is_match IS NULL, 'unlabelled', if(pair_id % 5 = 0, 'test', 'train')) AS data_split
        FROM match_labels""",
    ),
    "price_imputation_model": (
        "predicted_price",
        lambda price: 0 < price < math.inf,
        f"""SELECT retailer, sku, usable AS price,
            if(usable IS NULL, 'unlabelled', if(record_id % 5 = 0, 'test', 'train')) AS data_split
        FROM (SELECT *, if(price > 0 AND isfinite(price), price, NULL) AS usable FROM {LATEST_RECORDS})""",
    ),
    "price_change_forecast": (
        "change_probability",
        lambda probability: 0 <= probability <= 1,
        f"""{WITH_PRICES} SELECT supermarket, code, price_date,
            price != lead(price) OVER (PARTITION BY supermarket, code ORDER BY price_date) AS changed
        FROM daily QUALIFY price_date >= '2024-08-01'""",
    ),
    "pricing_pattern_clusters": (
        "cluster_no",
        lambda cluster: cluster in range(4),
        f"""{WITH_PRICES} SELECT supermarket, code, avg((price > previous_price)::INT) AS rise_share,
            avg((price < previous_price AND 10 * price > 9 * previous_price)::INT) AS small_cut_share,
            avg((10 * price <= 9 * previous_price)::INT) AS deep_cut_share
        FROM steps WHERE previous_price IS NOT NULL GROUP BY ALL""",
    ),
}


def held_out(result: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(result).query("data_split == 'test'")


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def within_cluster_sum_of_squares(points: pd.DataFrame, clusters) -> float:
    return ((points - points.groupby(clusters).transform("mean")) ** 2).to_numpy().sum()


def best_reference_inertia(points: pd.DataFrame) -> float:
    def compute_inertia(seed: int) -> float:
        centroids = points.drop_duplicates().sample(4, random_state=seed).to_numpy()
        for _ in range(50):
            assignments = (
                ((points.to_numpy()[:, None] - centroids) ** 2)
                .sum(axis=2)
                .argmin(axis=1)
            )
            centroids = points.groupby(assignments).mean().to_numpy()
        return within_cluster_sum_of_squares(points, assignments)

    return min(map(compute_inertia, range(10)))


@parametrize_all_datasets
@pytest.mark.parametrize("job", MODEL_OUTPUT_SPECS)
def test_every_row_is_preserved_and_scored(job, data_dir, result):
    prediction_col, is_valid, query = MODEL_OUTPUT_SPECS[job]
    assert all(is_valid(row[prediction_col]) for row in result)
    actual = [
        {name: value for name, value in row.items() if name != prediction_col}
        for row in result
    ]
    assert_same_rows(actual, run_sql(data_dir, query))


@parametrize_sample_dataset
@pytest.mark.parametrize("job", ["card_category_classifier"])
def test_category_classifier_is_accurate_without_label_leakage(
    spark, tmp_path, data_dir, result
):
    test_pdf = held_out(result)
    assert (test_pdf.label == test_pdf.predicted).mean() >= 0.8
    test_titles = set(test_pdf.titulo)
    cards = [
        (
            {**card, "categoria_nivel_2": card["categoria_nivel_2"] and "Otro"}
            if card["titulo"] in test_titles
            else card
        )
        for card in read_table_rows(data_dir, "product_cards")
    ]
    rerun = collect_rows(
        models.card_category_classifier(
            spark, append_rows(tmp_path, product_cards=cards)
        )
    )
    assert {row["titulo"]: row["predicted"] for row in rerun} == {
        row["titulo"]: row["predicted"] for row in result
    }


@parametrize_sample_dataset
@pytest.mark.parametrize("job", ["product_match_model"])
def test_match_model_is_accurate_and_symmetric_without_label_leakage(
    spark, tmp_path, data_dir, result
):
    test_pdf = held_out(result)
    assert roc_auc(test_pdf.is_match, test_pdf.match_probability) >= 0.88

    def swap_sides_and_flip_test_label(pair: dict) -> dict:
        fields = ("retailer", "name", "price")
        swapped = {
            f"{field}_{side}": pair[f"{field}_{other}"]
            for field in fields
            for side, other in ("ab", "ba")
        }
        return {
            **pair,
            **swapped,
            "is_match": (
                pair["is_match"] if pair["pair_id"] % 5 else not pair["is_match"]
            ),
        }

    pairs = [
        swap_sides_and_flip_test_label(pair)
        for pair in read_table_rows(data_dir, "match_labels")
    ]
    rerun = collect_rows(
        models.product_match_model(spark, append_rows(tmp_path, match_labels=pairs))
    )
    before, after = (
        {row["pair_id"]: row["match_probability"] for row in rows}
        for rows in (result, rerun)
    )
    assert after == pytest.approx(before, abs=1e-9)


@parametrize_sample_dataset
@pytest.mark.parametrize("job", ["price_imputation_model"])
def test_price_imputation_beats_mean_baseline_without_target_leakage(
    spark, tmp_path, data_dir, result
):
    test_pdf = held_out(result)
    mean_log_price = np.log(
        pd.DataFrame(result).query("data_split == 'train'").price
    ).mean()
    log_errors = np.log(test_pdf.price / test_pdf.predicted_price)
    assert np.linalg.norm(log_errors) <= 0.6 * np.linalg.norm(
        np.log(test_pdf.price) - mean_log_price
    )
    records = [
        record if record["record_id"] % 5 else {**record, "price": 7.0}
        for record in read_table_rows(data_dir, "catalog_products")
    ]
    rerun = collect_rows(
        models.price_imputation_model(
            spark, append_rows(tmp_path, catalog_products=records)
        )
    )
    before, after = (
        {(row["retailer"], row["sku"]): row["predicted_price"] for row in rows}
        for rows in (result, rerun)
    )
    assert after == pytest.approx(before, rel=1e-9)


@parametrize_sample_dataset
@pytest.mark.parametrize("job", ["price_change_forecast"])
def test_forecast_beats_random_baseline_without_lookahead_bias(
    spark, tmp_path, data_dir, result
):
    labelled_pdf = pd.DataFrame(result).dropna(subset="changed")
    assert roc_auc(labelled_pdf.changed, labelled_pdf.change_probability) >= 0.65
    local_midnight = datetime(2024, 8, 20, 4, tzinfo=UTC)
    history = [
        row
        for row in read_table_rows(data_dir, "price_listings")
        if row["ingestion_time"] < local_midnight
    ]
    rerun = collect_rows(
        models.price_change_forecast(
            spark, append_rows(tmp_path, price_listings=history)
        )
    )
    before, after = (
        {
            (row["supermarket"], row["code"], row["price_date"]): row[
                "change_probability"
            ]
            for row in rows
        }
        for rows in (
            [row for row in result if row["price_date"] < date(2024, 8, 20)],
            rerun,
        )
    )
    assert after == pytest.approx(before, abs=1e-9)


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
@pytest.mark.parametrize("job", ["pricing_pattern_clusters"])
def test_cluster_inertia_is_close_to_best_of_ten_reference_runs(result):
    products_pdf = pd.DataFrame(result)
    points = products_pdf[["rise_share", "small_cut_share", "deep_cut_share"]]
    assert within_cluster_sum_of_squares(
        points, products_pdf.cluster_no
    ) <= 1.02 * best_reference_inertia(points)


def test_k_means_inertia_is_close_to_reference_on_many_distinct_points(spark):
    points = pd.DataFrame(
        np.random.default_rng(1).random((2000, 2)) ** 2, columns=["x", "y"]
    )
    clustered_pdf = k_means(spark.createDataFrame(points), ["x", "y"], 4).toPandas()
    assert within_cluster_sum_of_squares(
        clustered_pdf[["x", "y"]], clustered_pdf.cluster_no
    ) <= 1.05 * best_reference_inertia(points)


def test_k_means_assigns_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    clustered_df = k_means(
        create_df(spark, "x double", [(0.0,), (1e-9,), (1.0,), (1.0,)]), ["x"], 4
    )
    assert (
        clustered_df.select("cluster_no").distinct().count()
        == clustered_df.distinct().count()
        == 3
    )


def test_match_probability_is_constant_with_single_class_labels(spark, tmp_path):
    base_pair = {"retailer_a": "a", "retailer_b": "b", "name_a": "Yerba"}
    pairs = [
        {**base_pair, "pair_id": n, "name_b": name, "is_match": True}
        for n, name in enumerate(["Yerba", "Sal", ""])
    ]
    scored_df = models.product_match_model(
        spark, append_rows(tmp_path, match_labels=pairs)
    )
    assert scored_df.select("match_probability").distinct().count() == 1
