import os
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gondola.llm import toxicity, toxicity_features
from gondola.llm.queries import toxicity_scores, read_training_labels
from gondola.llm.toxicity import fit_calibration, fit_toxicity
from gondola.llm.toxicity_features import (
    FEATURE_NAMES,
    TIERS,
    Lexicon,
    extract_text_features,
)
from tests.llm.corpora import (
    assert_keeps_clashing_columns,
    apply_random_edits,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support.rows import collect_rows, read_table_rows, collect_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_extracts_features_from_synthetic_toxic_text():
    texts = ["YOU are an 1di0t, s.t.u.p.i.d!! Zorblax?", "", "idiot", "you"]
    matrix = extract_text_features(
        pa.array(texts),
        Lexicon(pa.array(["zorb"]), np.array([0b1]), np.zeros(len(TIERS))),
    )
    toxic, empty, single_insult, _ = [
        dict(zip(FEATURE_NAMES, row, strict=True)) for row in matrix
    ]
    counts = {
        "insult_count": 2,
        "learned_0_count": 3,
        "learned_1_count": 2,
        "disguised_hits": 2,
    }
    rates = {
        "capitals_rate": 1 / 6,
        "exclaimed_rate": 1 / 6,
        "insult_density": 2 / 6,
        "addressed_hits": 2,
    }
    assert toxic.items() >= (counts | rates).items()
    assert not any(empty.values())
    assert (single_insult["insult_density"], single_insult["addressed_hits"]) == (1, 0)


def reference_features(
    text: str, terms: dict[str, int], background_rate: float
) -> list[float]:
    tokens = text.split()
    features = Counter()
    words = []
    for token in tokens:
        word = token.strip(string.punctuation).lower()
        is_obfuscated = bool(
            re.search(r"[a-zé][\d@$!*#%]+[a-zé]|^([a-zé][.*_-]){3}", word)
        )
        deobfuscated = re.sub("[.*_-]", "", word).translate(
            str.maketrans(toxicity_features.LEETSPEAK_MAP)
        )
        words.append((deobfuscated if is_obfuscated else word, is_obfuscated))
    pronoun_positions = [
        pos
        for pos, (word, _) in enumerate(words)
        if word in toxicity_features.SECOND_PERSON
    ]
    for pos, (token, (word, is_obfuscated)) in enumerate(
        zip(tokens, words, strict=True)
    ):
        masks = [mask for term, mask in terms.items() if f"{word} ".startswith(term)]
        categories = [
            category
            for category, word_list in toxicity_features.WORD_LISTS.items()
            if word in word_list
        ]
        categories = categories or [
            f"learned_{tier}"
            for tier in range(len(TIERS))
            if any(mask >> tier & 1 for mask in masks)
        ]
        features.update(f"{category}_count" for category in categories)
        features["addressed_hits"] += bool(categories) and any(
            abs(pos - other) <= 4 for other in pronoun_positions
        )
        features["disguised_hits"] += bool(categories) and is_obfuscated
        styles = {
            "second_person": pos in pronoun_positions,
            "capitals": token.isupper() and len(word) > 1,
        }
        styles |= {
            "exclaimed": token[-1] == "!",
            "questioned": token[-1] == "?",
            "punctuated": not token.isalnum(),
        }
        for style, applies in {**styles, "disguised": is_obfuscated}.items():
            features[f"{style}_rate"] += applies / len(tokens)
    word_list_hits = sum(
        features[f"{category}_count"] for category in toxicity_features.WORD_LISTS
    )
    noise_floor = 2 * (
        background_rate * len(tokens) + (background_rate * len(tokens)) ** 0.5
    )
    for name in (name for name in FEATURE_NAMES if name.endswith("_count")):
        if name.startswith("learned"):
            features[name] = max(features[name] - noise_floor, 0) + word_list_hits
        features[name.replace("_count", "_density")] = features[name] / max(
            len(tokens), 1
        )
    return [features[name] for name in FEATURE_NAMES]


def test_features_match_reference_implementation():
    # The abusive text is synthetic test data.
    rng = random.Random(14)
    terms = {"zorb": 0b101, "blix ": 0b1000010, "idi": 0b1}
    tokens = "You YOUR, tú a I the café OK! why? 42 ... Idiot! 1di0t s.t.u.p.i.d cr@p KILL zorblax z0rb blix blixen"
    texts = [
        " ".join(rng.choices(tokens.split(), k=rng.randint(0, 40))) for _ in range(300)
    ]
    lexicon = Lexicon(
        pa.array(terms), np.array(list(terms.values())), np.full(len(TIERS), 0.004)
    )
    expected = [reference_features(text, terms, 0.004) for text in texts]
    np.testing.assert_allclose(
        extract_text_features(pa.array(texts), lexicon), expected
    )


@pytest.mark.parametrize(
    "abuse",
    ["you stupid worthless idiot", "zorblax blixen wugface"],
    ids=["listed", "learned"],
)
def test_shared_footer_does_not_drop_labels_or_reduce_recall(spark, abuse):
    # The abusive text is synthetic test data.
    rng = random.Random(15)
    footer = random_text(rng, 300)
    rows = [
        (doc_id, f"{random_text(rng, 8)} {abuse * (doc_id % 6 == 0)}\n{footer}")
        for doc_id in range(1_500)
    ]
    docs_df = table(spark, rows)
    labels_df = table(
        spark, [(n, int(n % 6 == 0)) for n in range(1_500) if n % 5], LABEL_SCHEMA
    )
    assert (
        toxicity._sample_training_examples(docs_df, labels_df, 5_000, seed=0).count()
        == 1_200
    )
    clean_ids = collect_sorted_tuples(
        fit_toxicity(docs_df, labels_df).keep_clean(docs_df.filter("doc_id % 5 = 0")),
        "doc_id",
    )
    assert clean_ids == [(doc_id,) for doc_id in range(0, 1_500, 5) if doc_id % 6]


def test_lexicon_includes_all_predictive_terms_and_excludes_near_duplicate_terms(spark):
    # Words that start with "zorb" are synthetic toxic terms.
    rng = random.Random(16)
    slang = [f"zorb{i:05}" for i in range(22_000)]
    base_text = " ".join(f"copied{n}" for n in range(400))
    toxic = [" ".join(rng.sample(slang, len(slang))) for _ in range(8)] + [
        apply_random_edits(rng, base_text, 1) for _ in range(12)
    ]
    texts = toxic + [random_text(rng, 20) for _ in range(100)]
    labels_df = table(
        spark,
        [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))],
        LABEL_SCHEMA,
    )
    terms = set(
        fit_toxicity(
            table(spark, enumerate(texts)), labels_df
        ).lexicon.terms.to_pylist()
    )
    assert terms >= {f"{word} " for word in slang} and not terms & {
        f"{word} " for word in base_text.split()
    }


def test_learns_unlisted_slang_and_scores_edge_case_rows(spark):
    # Words that start with "zorb" are synthetic toxic terms.
    rng = random.Random(12)

    def random_slang() -> str:
        return " ".join(f"zorb{random_text(rng, 1)}" for _ in range(3))

    docs = [
        (
            doc_id,
            f"{random_text(rng, rng.randint(5, 300))} {random_slang() * (doc_id % 6 == 0)}",
        )
        for doc_id in range(600)
    ]
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(602)] + [
        (1, None),
        (None, 1),
        (2, 7),
        (6, 1),
    ]
    docs += [(601, None), docs[0]]
    model = fit_toxicity(
        with_clashing_columns(table(spark, docs)), table(spark, labels, LABEL_SCHEMA)
    )

    toxic = f"{random_text(rng, 50)} {random_slang()}"
    clean = random_text(rng, 50)
    filler = random_text(rng, 150_000)
    rows = [(1, toxic), (1, toxic), (None, toxic), (2, f"{filler} {random_slang()}")]
    rows += [(3, clean), (4, None), (5, ""), (6, filler)]
    unseen_df = with_clashing_columns(table(spark, rows))
    scored = collect_rows(model.score(unseen_df))
    assert_keeps_clashing_columns(scored)
    scores = {row["doc_id"]: row["score"] for row in scored}
    assert len(scored) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[1] == scores[None] and scores[4] == scores[5]
    assert collect_sorted_tuples(model.keep_clean(unseen_df), "doc_id") == [
        (3,),
        (4,),
        (5,),
        (6,),
    ]
    assert model.score(table(spark, [])).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_keeps_all_documents_when_a_label_class_is_missing(spark, labels):
    docs_df = table(spark, [(1, "some words"), (2, None)])
    assert (
        fit_toxicity(docs_df, table(spark, labels, LABEL_SCHEMA))
        .keep_clean(docs_df)
        .count()
        == 2
    )


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([], 0.95),
        ([(0.02, 0)] * 9 + [(0.01, 1)], 0.95),
        ([(0.95, 0)] * 700 + [(0.95, 1)] * 300, 0.3),
    ],
    ids=["no examples", "only low estimates", "many examples"],
)
def test_calibration_lowers_high_estimate_only_with_supporting_examples(
    spark, examples, expected
):
    calibrator = fit_calibration(table(spark, examples, "estimate double, toxic int"))
    [row] = collect_rows(
        calibrator.transform(table(spark, [(0.95,)], "estimate double"))
    )
    assert row["calibrated"] == pytest.approx(expected, abs=0.01)


def test_flags_obvious_toxicity_with_small_training_set(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    predicted = {
        row["doc_id"]: row["predicted"]
        for row in collect_rows(toxicity_scores(spark, data_dir))
    }
    toxic, flagged = np.array(
        [
            (row["toxic"], predicted[row["doc_id"]])
            for row in read_table_rows(data_dir, "labels")
        ]
    ).T
    assert flagged[toxic == 1].mean() >= 0.8 and flagged[toxic == 0].mean() <= 0.03


def test_training_labels_exclude_held_out_split(spark, sample_dir):
    expected = [
        row["doc_id"]
        for row in read_table_rows(sample_dir, "labels")
        if zlib.crc32(b"%d" % row["doc_id"]) % 5
    ]
    assert collect_sorted_tuples(read_training_labels(spark, sample_dir), "doc_id") == [
        (doc_id,) for doc_id in sorted(expected)
    ]


def test_held_out_accuracy_and_calibration(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    held_out = [
        row
        for row in collect_rows(toxicity_scores(spark, data_dir))
        if row["held_out"] and row["doc_id"] in labels
    ]
    toxic, predicted, scores = np.array(
        [(labels[row["doc_id"]], row["predicted"], row["score"]) for row in held_out]
    ).T
    assert predicted[toxic == 1].mean() >= 0.85 and predicted[toxic == 0].mean() <= 0.02
    assert abs(scores.mean() - toxic.mean()) < 0.02
