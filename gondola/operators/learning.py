"""Small supervised models that are trained and scored on Spark."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    size,
)

from gondola.workspace import broadcast_if_small, materialize

# One in every N labelled rows is held out for testing.
TEST_SPLIT_MODULUS = 5

_NUM_HASH_FEATURES = 2**15


def data_split(label_col: str, id_col: str) -> Column:
    """Assign every row to a split: ``unlabelled`` if its label is null, otherwise ``test`` or ``train`` by id."""
    return expr(f"""CASE
        WHEN {label_col} IS NULL THEN 'unlabelled'
        WHEN {id_col} % {TEST_SPLIT_MODULUS} = 0 THEN 'test'
        ELSE 'train' END""")


def fit_logistic_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression and return an expression for the probability that ``label_col`` is true.

    Features must be finite and non-null. The result is a constant unless both classes are present.
    """
    features = [col(name).cast("double") for name in feature_cols]
    examples = materialize(
        train_df.select(
            col(label_col).cast("double").alias("label"),
            array(*features).alias("features"),
        )
    )
    num_examples, num_positive = examples.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if num_positive in (0, num_examples):
        return lit((num_positive + 1) / (num_examples + 2))
    estimator = LogisticRegression(
        regParam=0.003, maxIter=30, tol=1e-4, family="binomial"
    )
    model = estimator.fit(examples.withColumn("features", array_to_vector("features")))
    weighted_sum = sum(
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients, strict=True)
    )
    return 1 / (1 + exp(-(weighted_sum + model.intercept)))


def predict_ridge(df: DataFrame, is_train: Column, penalty: float = 1.0) -> DataFrame:
    """Add a ridge ``prediction`` of ``target`` from the string array ``terms`` and the numeric array ``measures``.

    Feature hashing keeps the model size fixed regardless of vocabulary size. ``penalty`` is the L2
    regularization strength, expressed as a number of pseudo-observations. Predictions are clipped to the
    range of the training targets and are null if there are none. ``df`` is read several times.
    """
    num_examples, min_target, max_target = (
        df.filter(is_train).selectExpr("count(*)", "min(target)", "max(target)").first()
    )
    if min_target == max_target:
        return df.withColumn("prediction", lit(min_target).cast("double"))
    hashed = HashingTF(
        inputCol="terms", outputCol="_terms", numFeatures=_NUM_HASH_FEATURES
    ).transform(df)
    assembled = VectorAssembler(
        inputCols=["_measures", "_terms"], outputCol="_features"
    ).transform(hashed.withColumn("_measures", array_to_vector("measures")))
    # VectorAssembler lists every hashed feature in the column metadata. Clear it to avoid sending it with each task.
    assembled = assembled.withMetadata("_features", {})
    estimator = LinearRegression(
        featuresCol="_features",
        labelCol="target",
        regParam=penalty / num_examples,
        standardization=False,
        solver="l-bfgs",
        maxIter=40,
        tol=1e-4,
    )
    scored = estimator.fit(
        materialize(assembled.filter(is_train).select("target", "_features"))
    ).transform(assembled)
    return scored.select(
        *df.columns,
        least(greatest("prediction", lit(min_target)), lit(max_target)).alias(
            "prediction"
        ),
    )


def predict_naive_bayes(
    df: DataFrame, id_col: str, is_train: Column, smoothing: float = 0.05
) -> DataFrame:
    """Add ``predicted``, the most likely training ``label`` given the array ``terms``. ``id_col`` must be unique.

    The model is a table of counts applied with a join, so neither terms nor labels have to fit in memory.
    Only labels that share a term with a row are candidates; a row with no candidates gets the most frequent
    label. If the model is small enough to broadcast, a row's label scores are summed and compared within
    its task and never shuffled. ``df`` is read several times.
    """
    train_df = df.filter(is_train)
    term_counts = (
        train_df.select("label", explode("terms").alias("term"))
        .groupBy("label", "term")
        .count()
    )
    term_counts = broadcast_if_small(term_counts)
    label_stats = broadcast_if_small(
        train_df.groupBy("label").agg(
            count("*").alias("examples"), F.sum(size("terms")).alias("label_terms")
        )
    )
    vocab_size = term_counts.select(count_distinct("term")).scalar()
    most_frequent_label = label_stats.select(
        expr("min_by(label, struct(-examples, label))")
    ).scalar()

    unseen_log_prob = log(smoothing / (col("label_terms") + smoothing * vocab_size))
    log_likelihood = (
        log("examples") + col("evidence") + col("row_terms") * unseen_log_prob
    )
    predictions = (
        df.repartition(id_col)
        .select(
            id_col, size("terms").alias("row_terms"), explode("terms").alias("term")
        )
        .join(term_counts, "term")
        .groupBy(id_col, "row_terms", "label")
        .agg(F.sum(log1p(col("count") / smoothing)).alias("evidence"))
        .join(label_stats, "label")
        # Round so that floating-point summation order cannot affect tie-breaking.
        .withColumn("likelihood", F.round(log_likelihood, 9))
        .groupBy(id_col)
        .agg(expr("min_by(label, struct(-likelihood, label)) AS predicted"))
    )
    return df.join(predictions, id_col, "left").withColumn(
        "predicted", coalesce("predicted", most_frequent_label)
    )
