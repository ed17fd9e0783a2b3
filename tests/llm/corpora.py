"""Small synthetic corpora and pure-Python reference implementations of several operators."""

import random
import re
import string
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.tables import create_df

# Column names that collide with the operators' internal columns.
CLASHING_NAMES = (
    "row",
    "key",
    "size",
    "block",
    "bit",
    "node",
    "label",
    "features",
    "content",
    "_part",
    "a.b",
)

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return create_df(spark, schema, list(rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def assert_keeps_clashing_columns(rows: list[dict]) -> None:
    assert all(row[name] == name for row in rows for name in CLASHING_NAMES)


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices("ghijklmnopñé", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_shingles(text: str | None, n: int) -> set[tuple]:
    words = split_words((text or "").translate(_TO_LOWER))
    return (
        {tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def brute_force_components(
    texts: list[str | None], n: int, min_similarity: str
) -> list[set[int]]:
    """Return each text's connected component in the Jaccard similarity graph, as a set of indices."""
    shingle_sets = [word_shingles(text, n) for text in texts]
    threshold = Fraction(min_similarity)
    components = [{index} for index in range(len(texts))]
    for i, j in combinations(range(len(texts)), 2):
        min_size, max_size = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        if (
            min_size
            and components[i] is not components[j]
            and min_size * threshold.denominator >= max_size * threshold.numerator
        ):
            overlap = len(shingle_sets[i] & shingle_sets[j])
            if (
                overlap * threshold.denominator
                >= (min_size + max_size - overlap) * threshold.numerator
            ):
                components[i] |= components[j]
                for member in components[i]:
                    components[member] = components[i]
    return components
