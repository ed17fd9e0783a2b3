"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression.

Besides fixed word lists, the features use a lexicon of words and stems learned from the labels. The training
texts are split into folds, and each is featurized with an out-of-fold lexicon, so that training features match
those of unseen text. One fold is held out from tree training and used for calibration.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    greatest,
    least,
    left,
    lit,
    log,
    make_valid_utf8,
    pmod,
    when,
    xxhash64,
)

from gondola.llm.arrays import to_list_array, iter_byte_slices
from gondola.llm.frames import pack_row, text_or_empty, unpack_row, word_count
from gondola.llm.shingles import shingle_set
from gondola.llm.toxicity_features import (
    FEATURE_NAMES,
    STEM_LENGTHS,
    TIERS,
    Lexicon,
    distinct_words,
    extract_text_features,
)
from gondola.workspace import broadcast_if_small, stage

MAX_TRAINING_DOCUMENTS = 30_000
TREES, TREE_DEPTH, STEP_SIZE = 16, 3, 0.25

_NUM_FOLDS = 5
_FULL_LEXICON_INDEX = _NUM_FOLDS
_CALIBRATION_FOLD = 0
_EXAMPLES_PER_TASK = 20_000
# Isotonic regression produces many ties; blending in this fraction of the raw estimate preserves the ranking.
_TIE_BREAKING_SHARE = 0.02
_PRIOR_POINTS = 10
# Multiples of this step sum exactly in any order, so the lexicon does not depend on partitioning.
_WEIGHT_STEP = 2.0**-20


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _feature_vector(text: Column, fold: Column, lexicons: Sequence[Lexicon]) -> Column:
    """Return the feature vector of ``text``, computed with the lexicon at index ``fold``."""

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        matrix = np.zeros((len(texts), len(FEATURE_NAMES)))
        for batch in iter_byte_slices(texts):
            fold_ids = folds[batch].to_numpy()
            for fold_id in np.unique(fold_ids):
                matrix[batch][fold_ids == fold_id] = extract_text_features(
                    texts[batch].filter(fold_ids == fold_id), lexicons[fold_id]
                )
        return to_list_array(
            matrix.ravel(), np.arange(len(texts) + 1) * len(FEATURE_NAMES)
        )

    return array_to_vector(extract_features(text, fold))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_documents: int, seed: int
) -> DataFrame:
    """Sample labelled ids and return (text, toxic, fold, family) for their rows. ``family`` is the minimum shingle."""
    doc_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    matched = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    id_hash = xxhash64(lit(seed), "doc_id")
    sample = docs.select("doc_id", "text").join(
        broadcast_if_small(matched.orderBy(id_hash).limit(max_documents)), "doc_id"
    )
    texts = sample.select(
        _valid_utf8_text().alias("text"),
        "toxic",
        pmod(id_hash, lit(_NUM_FOLDS)).alias("fold"),
    )
    return stage(
        texts.withColumn(
            "family", coalesce(get(shingle_set(col("text"), 5), 0), lit(0))
        )
    )


def _with_weights(examples: DataFrame, base_rate: float) -> DataFrame:
    """Add a sample ``weight`` that down-weights near-duplicates when fitting the lexicon.

    Near-duplicates form one family with one label, so their rare words would look predictive. Texts that merely
    share a footer also form a family, but with the usual mix of labels. Within a family, the total weight of a
    label is therefore capped at one plus its expected count, given the other label's count and the base rate.
    """
    odds = lit(base_rate / (1 - base_rate))
    family_counts = examples.groupBy("family").agg(
        expr("sum(toxic) AS toxics"), expr("sum(1 - toxic) AS cleans")
    )
    same_label_count = expr("if(toxic = 1, toxics, cleans)")
    other_label_count = expr("if(toxic = 1, cleans, toxics)")
    expected_count = other_label_count * when(col("toxic") == 1, odds).otherwise(
        1 / odds
    )
    weight = (
        ceil(least(lit(1.0), (1 + expected_count) / same_label_count) / _WEIGHT_STEP)
        * _WEIGHT_STEP
    )
    return examples.join(broadcast_if_small(family_counts), "family").select(
        *examples.columns, weight.alias("weight")
    )


def _smoothed_toxic_rate(toxic: float, total: float) -> float:
    return (toxic + 0.25) / (total + 1)


def _log_likelihood_ratio(toxic: Column, total: Column, base_rate: float) -> Column:
    """Return the one-sided log-likelihood ratio of a term's toxic rate against ``base_rate``."""

    def class_llr(observed: Column, rate: float) -> Column:
        return when(observed > 0, observed * log(observed / (total * rate))).otherwise(
            0.0
        )

    return when(
        toxic > total * base_rate,
        class_llr(toxic, base_rate) + class_llr(total - toxic, 1 - base_rate),
    ).otherwise(0.0)


def _fit_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Fit an out-of-fold lexicon per fold, followed by one on all folds. Each includes every term with enough evidence."""
    toxic_weight = col("toxic") * col("weight")
    weight = col("weight")
    sums = [
        F.sum(toxic_weight),
        F.sum(weight),
        F.sum((weight - toxic_weight) * word_count()),
    ]
    *weight_totals, clean_word_count = examples.agg(*sums).first()
    base_rate = _smoothed_toxic_rate(*weight_totals)

    @arrow_udf("array<string>")
    def extract_words(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [distinct_words(texts[batch]) for batch in iter_byte_slices(texts)]
        )

    def sum_other_folds(fold: int, prefix: str) -> Column:
        return reduce(
            add,
            [col(f"{prefix}_{other}") for other in range(_NUM_FOLDS) if other != fold],
        )

    def tier_bitmask(fold: int) -> Column:
        toxic = sum_other_folds(fold, "toxic")
        total = sum_other_folds(fold, "total")
        llr = col(f"evidence_{fold}")
        bits = [
            ((llr >= min_llr) & (toxic >= min_rate * total)).cast("int")
            for min_llr, min_rate in TIERS
        ]
        return reduce(add, [bit * 2**tier for tier, bit in enumerate(bits)])

    fold_counts = {
        f"{name}_{fold}": F.sum(when(col("fold") == fold, amount).otherwise(0.0))
        for name, amount in (("toxic", toxic_weight), ("total", weight))
        for fold in range(_NUM_FOLDS)
    }
    padded_word = concat("word", lit(" "))
    terms = array_distinct(
        array(padded_word, *[left(padded_word, lit(length)) for length in STEM_LENGTHS])
    )
    lexicon_ids = range(_NUM_FOLDS + 1)
    llr_columns = {
        f"evidence_{i}": _log_likelihood_ratio(
            sum_other_folds(i, "toxic"), sum_other_folds(i, "total"), base_rate
        )
        for i in lexicon_ids
    }
    term_stats = (
        examples.select(
            "fold", "toxic", "weight", explode(extract_words("text")).alias("word")
        )
        .groupBy("word")
        .agg(*[count.alias(name) for name, count in fold_counts.items()])
        .withColumn("term", explode(terms))
        .groupBy("term")
        .agg(*[F.sum(name).alias(name) for name in fold_counts])
        .withColumns(llr_columns)
        .filter(greatest(*llr_columns) >= min(min_llr for min_llr, _ in TIERS))
        .select(
            "term",
            *fold_counts,
            *[tier_bitmask(i).alias(f"tiers_{i}") for i in lexicon_ids],
        )
        .toArrow()
    )
    masks = np.array([term_stats[f"tiers_{i}"].to_numpy() for i in lexicon_ids])
    clean_counts = np.array(
        [
            term_stats[f"total_{fold}"].to_numpy() - term_stats[f"toxic_{fold}"]
            for fold in range(_NUM_FOLDS)
        ]
    )
    false_positives = np.array(
        [
            (clean_counts * (masks[:_NUM_FOLDS] >> tier & 1)).sum()
            for tier in range(len(TIERS))
        ]
    )
    return [
        Lexicon(
            term_stats["term"].combine_chunks(),
            mask,
            false_positives / max(clean_word_count, 1),
        )
        for mask in masks
    ]


def _with_estimate(df: DataFrame, gbt_model: Transformer) -> DataFrame:
    return gbt_model.transform(df).withColumn(
        "estimate", vector_to_array(col("probability"))[1]
    )


def fit_calibration(estimates: DataFrame) -> Transformer:
    """Fit an isotonic regression from ``estimate`` to ``calibrated`` on any number of (estimate, toxic) rows.

    A few points on the diagonal are added as a prior, which keeps the output close to the raw estimate where data
    is sparse. Without them, every estimate above the highest training example would get that example's score.
    """
    probability = (col("id") + 0.5) / _PRIOR_POINTS
    prior = estimates.sparkSession.range(0, _PRIOR_POINTS, 1, 1).select(
        probability.alias("estimate"), probability.alias("toxic")
    )
    calibrator = IsotonicRegression(
        featuresCol="estimate", labelCol="toxic", predictionCol="calibrated"
    )
    return calibrator.fit(estimates.select("estimate", "toxic").unionByName(prior))


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon and a function that adds ``score`` to a DataFrame of feature vectors."""

    lexicon: Lexicon
    add_score: Callable[[DataFrame], DataFrame]

    def _scored(self, docs: DataFrame) -> DataFrame:
        return self.add_score(
            pack_row(
                docs,
                features=_feature_vector(_valid_utf8_text(), lit(0), [self.lexicon]),
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability from 0 to 1 that ``text`` is toxic. The score depends only on the text.

        Null text is treated as empty, and long text is not truncated. Identical texts get the same score, duplicate
        rows are kept, and empty input gives empty output. Other columns are kept; an existing ``score`` is replaced.
        """
        return unpack_row(self._scored(docs), "score")

    def keep_clean(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that score below ``threshold``, with their columns unchanged."""
        return unpack_row(self._scored(docs).filter(col("score") < threshold))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on documents (doc_id, text) and labels (doc_id, toxic), sampling at most ``max_documents`` ids.

    There is no other size limit: every row with a sampled id is an example, and the lexicon includes all predictive
    terms from their full texts. Labels that are null, not 0 or 1, or match no document are ignored; an id with
    conflicting labels is toxic. If a class is missing from the examples, as with empty input, the model scores
    every text with their smoothed toxic rate.
    """
    examples = _sample_training_examples(docs, labels, max_documents, seed)
    is_holdout = col("fold") == _CALIBRATION_FOLD
    counts = {
        (holdout, toxic): count
        for holdout, toxic, count in examples.groupBy(is_holdout, "toxic")
        .count()
        .collect()
    }
    base_rate = _smoothed_toxic_rate(
        sum(count for (_, toxic), count in counts.items() if toxic),
        sum(counts.values()),
    )
    if not counts.keys() >= {(False, 0), (False, 1)}:
        empty_lexicon = Lexicon(
            pa.array([], pa.string()), np.zeros(0, int), np.zeros(len(TIERS))
        )
        return ToxicityModel(
            empty_lexicon, lambda df: df.withColumn("score", lit(base_rate))
        )

    lexicons = _fit_lexicons(_with_weights(examples, base_rate))
    features_df = examples.select(
        "fold",
        "toxic",
        _feature_vector(col("text"), col("fold"), lexicons).alias("features"),
    )
    num_partitions = sum(counts.values()) // _EXAMPLES_PER_TASK + 1
    features_df = stage(features_df).coalesce(num_partitions)
    classifier = GBTClassifier(
        labelCol="toxic",
        maxIter=TREES,
        maxDepth=TREE_DEPTH,
        stepSize=STEP_SIZE,
        seed=seed,
    )
    gbt_model = classifier.setMinInstancesPerNode(3).fit(
        features_df.filter(~is_holdout)
    )
    calibrator = fit_calibration(
        _with_estimate(features_df.filter(is_holdout), gbt_model)
    )
    score = col("calibrated") + _TIE_BREAKING_SHARE * (
        col("estimate") - col("calibrated")
    )
    return ToxicityModel(
        lexicons[_FULL_LEXICON_INDEX],
        lambda df: calibrator.transform(_with_estimate(df, gbt_model)).withColumn(
            "score", score
        ),
    )
