"""Report queries that run each corpus operator on a full table in a data directory and return one row per result."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    every,
    expr,
    floor,
    isnotnull,
    lit,
    octet_length,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gondola.llm.bpe import ByteBpeTokenizer, encode_and_pack_tokens
from gondola.llm.centroids import cluster_vectors
from gondola.llm.conversation_repair import audit_conversations
from gondola.llm.exact_search import top_inner_products
from gondola.llm.frames import text_or_empty
from gondola.llm.jaccard_join import find_similarity_groups
from gondola.llm.line_dedup import find_repeated_lines, remove_lines
from gondola.llm.mixing import cyclic_weights, plan_mix
from gondola.llm.neighbours import nearest_neighbours
from gondola.llm.repeats import find_repeated_words, find_repeats, text_key
from gondola.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from gondola.llm.sharding import assign_shards, stored_size
from gondola.llm.tables import read_corpus_table
from gondola.llm.toxicity import fit_toxicity
from gondola.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from gondola.llm.vector_tiles import is_finite_vector
from gondola.workspace import broadcast_if_small, stage

MIX_CONFIG = {
    "weighting": cyclic_weights([5, 2, 1]),
    "total_ratio": 1.5,
    "max_epochs": 2,
}

URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]

QUERY_ID_MODULUS = 20


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end spans, with counts and a digest of the base rule matches.

    Base rule spans cover the whole match, so the span of an assignment starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [*[replace(rule, whole_match=True) for rule in BASE_RULES], *FORMAT_RULES]
    return find_secrets(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), rules
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under ``MIX_CONFIG``, with its source's size and target."""
    plan_df = plan_mix(read_corpus_table(spark, data_dir, "documents"), **MIX_CONFIG)
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts.

    Byte balancing does not define where a row would move if a shard were added, so ``grown_shard`` is null.
    """
    sizes_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    sharded_df = assign_shards(
        sizes_df, shards, col("size"), col("text_hash"), col("doc_id")
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def _is_query() -> Column:
    return col("vec_id") % QUERY_ID_MODULUS == 0


def _read_quantised_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    finite_df = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding")
    )
    return finite_df.withColumn(
        "embedding", transform("embedding", lambda value: floor(64 * value))
    )


def exact_top_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` inner products for every 20th embedding, with components quantised as floor(64 * x)."""
    vectors = _read_quantised_embeddings(spark, data_dir)
    return top_inner_products(vectors.filter(_is_query()), vectors, k)


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` nearest neighbours by inner product for every 20th embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(_is_query()), vectors, k)


def embedding_clusters(
    spark: SparkSession, data_dir: str, k: int = 16, rounds: int = 3
) -> DataFrame:
    """Return the k-means cluster of each 64-dimensional embedding, with per-cluster and total inertia.

    Components are quantised as floor(64 * x). Inertia is the sum of squared distances; like the distances
    themselves, it is null if it overflows 64 bits.
    """

    def sum_or_null(col_name: str) -> Column:
        return when(
            every(isnotnull(col_name)),
            F.sum(col(col_name).cast("decimal(38, 0)")).try_cast("bigint"),
        )

    centroids, assignments = cluster_vectors(
        _read_quantised_embeddings(spark, data_dir), k, dimensions=64, rounds=rounds
    )
    assignments = stage(assignments.select("vec_id", "cluster", "distance"))
    digests = centroids.select(
        "cluster", expr("sha2(array_join(centroid, ','), 256) AS centroid_sha256")
    )
    inertias = assignments.groupBy("cluster").agg(
        sum_or_null("distance").alias("cluster_inertia")
    )
    clusters = broadcast_if_small(inertias.join(digests, "cluster"))
    inertia = clusters.select(sum_or_null("cluster_inertia")).scalar().alias("inertia")
    return assignments.join(clusters, "cluster").select(
        *assignments.columns, "cluster_inertia", inertia, "centroid_sha256"
    )


def token_digests() -> list[Column]:
    """Return columns for the token count, token id digest and decoded text digest of ``encode_and_pack_tokens``."""
    return [
        expr("length(packed_ids) div 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document's text and return its ``token_digests``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_and_pack_tokens(docs, ByteBpeTokenizer(tokenizer_path)).select(
        "doc_id", *token_digests()
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and span counts for repeats of 400 bytes or more, and a digest of the rest.

    A passage of 50 short words falls below that threshold and is not removed, so ``n_repeated_words`` separately
    counts the words in repeated passages of over 50 words, and ``has_repeated_passage`` flags documents with any.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes_df = docs.select(
        "doc_id",
        text_key().alias("text_key"),
        octet_length(text_or_empty()).alias("n_bytes"),
    )
    summary_exprs = [
        "length(kept) AS n_kept",
        "size(runs) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    ]
    byte_stats_df = stage(find_repeats(docs).selectExpr("text_key", *summary_exprs))
    word_count_expr = (
        "aggregate(runs, 0L, (total, run) -> total + run.end - run.start) AS n_words"
    )
    word_stats_df = find_repeated_words(docs).selectExpr("text_key", word_count_expr)
    return sizes_df.join(
        stage(byte_stats_df.join(word_stats_df, "text_key", "full")), "text_key", "left"
    ).selectExpr(
        "doc_id",
        "bigint(n_bytes) AS n_bytes",
        "coalesce(n_bytes - n_kept, 0L) AS n_removed",
        "coalesce(n_spans, 0L) AS n_spans",
        "coalesce(kept_sha256, lower(hex(text_key))) AS kept_sha256",
        "coalesce(n_words, 0L) AS n_repeated_words",
        "n_words IS NOT NULL AS has_repeated_passage",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped for occurring in three or more documents, and hash the remaining text."""
    docs = find_repeated_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return docs.select(
        "doc_id",
        size(split(text_or_empty(), "\n")).cast("bigint").alias("n_lines"),
        size("dropped_lines").cast("bigint").alias("n_dropped"),
        sha2(remove_lines(text_or_empty(), col("dropped_lines")), 256).alias(
            "kept_sha256"
        ),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.9 on three-word shingles."""
    return find_similarity_groups(
        read_corpus_table(spark, data_dir, "documents"), n=3, similarity=0.9
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% of documents whose labels are held out for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out split."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = fit_toxicity(docs, read_training_labels(spark, data_dir)).score(docs)
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES``. Pages that match no rule are allowed."""
    rule_structs = array(*[struct(*map(lit, rule)) for rule in URL_RULES])
    rules_df = spark.tvf.inline(rule_structs).toDF("host", "path", "verdict")
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules_df
    ).drop("url")


def conversation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's validation errors, the minimum-cost edits that repair it and a digest of the result."""
    return audit_conversations(read_corpus_table(spark, data_dir, "conversations"))
