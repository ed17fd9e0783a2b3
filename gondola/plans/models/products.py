"""Product models: category classification, product matching and price imputation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    coalesce,
    col,
    concat,
    exp,
    flatten,
    greatest,
    least,
    lit,
    ln,
    log1p,
    max_by,
    nullif,
    size,
    tanh,
    transform,
    trim,
    when,
)

from gondola.functions.retail import finite_or_null, to_base_units
from gondola.functions.text import (
    keep_alphanumeric,
    normalize_text,
    jaccard_similarity,
    extract_numbers,
    extract_stems,
    extract_trigrams,
)
from gondola.operators.learning import (
    data_split,
    fit_logistic_regression,
    predict_naive_bayes,
    predict_ridge,
)
from gondola.operators.series import SKU_KEY, get_latest_records
from gondola.sources.tables import read_table
from gondola.workspace import materialize

# Menu branch for special offers. Excluded from labels because it is not a real product category.
OFFERS_BRANCH = "Ofertas"


def _is_train() -> Column:
    return col("data_split") == "train"


def _prefixed_term(prefix: str, value: Column | str) -> Column:
    return concat(lit(f"{prefix}:"), value)


def card_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a naive Bayes classifier on titles and brands to categorize cards that have no menu path."""
    category = when(
        ~col("categoria_nivel_1").eqNullSafe(OFFERS_BRANCH), col("categoria_nivel_2")
    )
    brand = nullif(keep_alphanumeric("brand"), lit(""))
    titles = materialize(
        read_table(spark, data_dir, "product_cards")
        .filter("titulo != ''")
        .groupBy("titulo")
        .agg(
            max_by(category, when(category.isNotNull(), col("card_id"))).alias("label"),
            F.min("card_id").alias("first_card"),
            F.max("marca").alias("marca"),
        )
        .withColumns(
            {"title": normalize_text("titulo"), "brand": normalize_text("marca")}
        )
        .select(
            "titulo",
            data_split("label", "first_card").alias("data_split"),
            "label",
            array_compact(
                array_append(extract_stems("title"), _prefixed_term("brand", brand))
            ).alias("terms"),
        )
    )
    return predict_naive_bayes(titles, "titulo", _is_train()).drop("terms")


def _build_similarity_features(pairs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add symmetric similarity features to each pair, and return the DataFrame and the feature names."""
    normalized = pairs.withColumns(
        {f"text_{side}": normalize_text(f"name_{side}") for side in "ab"}
    )
    normalized = normalized.withColumns(
        {f"stems_{side}": extract_stems(f"text_{side}") for side in "ab"}
    )
    only_a = size(array_except("stems_a", "stems_b"))
    only_b = size(array_except("stems_b", "stems_a"))
    price_gap = F.abs(ln("price_a") - ln("price_b"))
    features = {
        "shared_words": jaccard_similarity(col("stems_a"), col("stems_b")),
        "shared_numbers": jaccard_similarity(
            extract_numbers("text_a"), extract_numbers("text_b")
        ),
        "shared_spelling": jaccard_similarity(
            extract_trigrams(keep_alphanumeric("text_a")),
            extract_trigrams(keep_alphanumeric("text_b")),
        ),
        "conflicting_words": log1p(least(only_a, only_b)),
        "extra_words": log1p(greatest(only_a, only_b)),
        "price_gap": coalesce(tanh(price_gap), lit(0.0)),
        "price_unknown": price_gap.isNull(),
        "same_retailer": col("retailer_a") == col("retailer_b"),
    }
    return normalized.withColumns(features), list(features)


def product_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on hand-labelled listing pairs and score each pair's match probability."""
    features_df, feature_cols = _build_similarity_features(
        read_table(spark, data_dir, "match_labels")
    )
    split = data_split("is_match", "pair_id").alias("data_split")
    pairs = materialize(features_df.select("pair_id", split, "is_match", *feature_cols))
    probability = fit_logistic_regression(
        pairs.filter(_is_train()), feature_cols, "is_match"
    )
    return pairs.select(
        "pair_id", "data_split", "is_match", probability.alias("match_probability")
    )


def price_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices with a ridge regression on retailer, name, brand, categories and pack size."""
    quantity, base_unit = to_base_units(finite_or_null("sub_qty"), trim("sub_unit"))
    attribute_terms = array(
        _prefixed_term("retailer", "retailer"),
        _prefixed_term("brand", keep_alphanumeric("brand")),
        _prefixed_term("unit", when(quantity > 0, base_unit).otherwise("none")),
    )
    category_terms = transform(
        "categories", lambda category: _prefixed_term("category", category["name"])
    )
    term_lists = array_compact(
        array(attribute_terms, category_terms, extract_stems("name"))
    )
    products = materialize(
        get_latest_records(read_table(spark, data_dir, "catalog_products"))
        .withColumns({"name": normalize_text("name"), "brand": normalize_text("brand")})
        .withColumn("price", when(finite_or_null("price") > 0, col("price")))
        .select(
            *SKU_KEY,
            data_split("price", "record_id").alias("data_split"),
            "price",
            ln("price").alias("target"),
            array(coalesce(ln(quantity), lit(0.0))).alias("measures"),
            array_compact(flatten(term_lists)).alias("terms"),
        )
    )
    predictions = predict_ridge(products, _is_train())
    return predictions.select(
        *SKU_KEY, "data_split", "price", exp("prediction").alias("predicted_price")
    )
