"""Training corpus pipeline: toxicity filtering, near-deduplication, secret redaction, source mixing, tokenization.

Every stage takes (spark, docs, sf_dir). All but the last return the ``documents`` schema; extra columns are
dropped regardless of name. Texts are never truncated, nulls are allowed in any column and passed through, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, nullif

from gondola.llm.bpe import ByteBpeTokenizer, encode_and_pack_tokens
from gondola.llm.jaccard_join import drop_near_duplicates
from gondola.llm.mixing import mix_sources
from gondola.llm.queries import MIX_CONFIG, token_digests, read_training_labels
from gondola.llm.secret_scan import redact_secrets
from gondola.llm.tables import read_corpus_table
from gondola.llm.toxicity import fit_toxicity
from gondola.workspace import stage

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and keep the documents that score below 0.5.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together. Unless both classes
    are labeled, every document's score is the smoothed toxic rate of the labels, so with no labels all are kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return fit_toxicity(docs, read_training_labels(spark, sf_dir)).keep_clean(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Duplicate rows are reduced to one. Texts that are null or have no words never match and are all kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), n=5, similarity=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, updating ``n_chars`` if the text length changes.

    Overlapping secrets share one placeholder. Private keys are fully redacted, even if escaped, encrypted or
    truncated. Null and empty texts are unchanged, and duplicate rows are preserved.
    """
    redacted = redact_secrets(
        docs.select(*DOCUMENT_COLUMNS, length("text").alias("length_before"))
    )
    n_chars = coalesce(nullif(length("text"), col("length_before")), "n_chars")
    return redacted.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to ``MIX_CONFIG``, emitting each one zero, one or two times.

    A null source is treated as its own source, null text has zero words, and duplicate rows are counted
    separately. Ties in document size are broken by hash, so the result is deterministic.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), **MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed token ids, token count and digests for each row.

    Null or empty text produces no tokens, and duplicate rows are encoded separately.
    """
    return encode_and_pack_tokens(docs, ByteBpeTokenizer()).select(
        "doc_id", *token_digests(), "lang", "source", "packed_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("secrets", redact),
    ("mixing", mix),
    ("tokenization", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
