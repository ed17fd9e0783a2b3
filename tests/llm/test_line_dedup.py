import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from gondola.llm import line_dedup, sql
from gondola.llm.line_dedup import (
    MAX_BROADCAST_INDEX_BYTES,
    drop_repeated_lines,
    find_repeated_lines,
    build_line_index,
)
from gondola.llm.perfect_hash import PerfectHash
from gondola.llm.queries import repeated_lines
from tests.llm.corpora import (
    assert_keeps_clashing_columns,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support.rows import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
)

FOOTER = "All rights are reserved."
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        "\n\n",
        FOOTER,
        f" \t{FOOTER.upper()}\v\f\r\n\n{FOOTER}\n",
        f" {FOOTER}",
        f"{FOOTER}\r{FOOTER}",
    ),
    *[f"{'😀' * 19}\n{'é' * 20}\n  {'x' * 19}  "] * 3,
    "É" * 20,
    *["Only two documents say this.\n" * 2] * 2,
    f"A line of its own.\n{FOOTER}",
]

parametrize_broadcast_limit = pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_INDEX_BYTES, 0], ids=["in place", "routed"]
)


def reference_line_dedup(rows: list[tuple], min_documents: int = 3) -> list[tuple]:
    def normalize_line(line: str) -> bytes:
        return line.encode().strip().lower()

    def rank(doc_id: int | None) -> float:
        return -np.inf if doc_id is None else doc_id

    ranks_by_key = defaultdict(list)
    for doc_id, text in rows:
        for key in {normalize_line(line) for line in (text or "").split("\n")}:
            ranks_by_key[key].append(rank(doc_id))
    max_rank_by_key = {
        key: max(ranks)
        for key, ranks in ranks_by_key.items()
        if len(ranks) >= min_documents and len(key.decode()) >= 20
    }

    def deduplicate_lines(doc_id: int | None, text: str) -> str:
        return "\n".join(
            line
            for line in text.split("\n")
            if max_rank_by_key.get(normalize_line(line), rank(doc_id)) == rank(doc_id)
        )

    return [(doc_id, text and deduplicate_lines(doc_id, text)) for doc_id, text in rows]


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(-(2**63), 2**63, (count, 2))
    keys[: count // 3, 0], keys[count - count // 3 :, 1] = 7, 7
    perfect_hash = PerfectHash.over(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 64 * len(perfect_hash.words) <= 3.5 * count + 256
    assert set(perfect_hash.slots(np.arange(200).reshape(-1, 2))) <= set(
        range(-1, count)
    )


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="must differ"):
        PerfectHash.over(np.ones((2, 2), np.int64))


@parametrize_broadcast_limit
def test_sharded_dedup_matches_reference_on_edge_cases_and_hot_key(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 3_000)
    rng = random.Random(5)
    line_pool = [random_text(rng, rng.randint(2, 8)) for _ in range(900)]
    texts = [
        "\n".join([FOOTER, *rng.choices(line_pool, k=rng.randint(0, 12))])
        for _ in range(400)
    ]
    long_text = "\n".join(
        rng.choice([FOOTER, rng.choice(line_pool), random_text(rng, 6)])
        for _ in range(60_000)
    )
    rows = [
        *enumerate([long_text, *EDGE_CASE_TEXTS, *texts]),
        (None, FOOTER),
        (None, texts[0]),
        (7, texts[1]),
    ]
    rows += [rows[-4], rows[20], *[(None, "Nobody with an id says this.")] * 3]
    docs_df = with_clashing_columns(table(spark, rows)).selectExpr(
        "*", "1 AS dropped_lines", "2 AS shard"
    )
    index_df = build_line_index(docs_df, keys_per_shard=100)
    cleaned = collect_rows(
        drop_repeated_lines(docs_df, index=index_df, max_broadcast_bytes=limit)
    )
    assert_keeps_clashing_columns(cleaned)
    assert index_df.count() > 5 and {
        (row["dropped_lines"], row["shard"]) for row in cleaned
    } == {(1, 2)}
    assert Counter((row["doc_id"], row["text"]) for row in cleaned) == Counter(
        reference_line_dedup(rows)
    )


@parametrize_broadcast_limit
def test_saved_index_supports_other_thresholds_and_new_documents(
    spark, tmp_path, limit
):
    build_line_index(
        table(spark, enumerate(EDGE_CASE_TEXTS)), keys_per_shard=1
    ).write.parquet(f"{tmp_path}/index")
    index_df = spark.read.parquet(f"{tmp_path}/index")
    rng = random.Random(6)
    unseen_lines = [random_text(rng, 9) for _ in range(500)]
    docs_df = table(
        spark,
        [
            (99, "\n".join([*unseen_lines, "only two documents say this.", FOOTER])),
            (100, None),
        ],
    )
    for min_documents, line_numbers in {2: [500, 501], 3: [501], 4: []}.items():
        result_df = find_repeated_lines(docs_df, min_documents, index_df, limit)
        assert collect_sorted_tuples(result_df, "doc_id", "dropped_lines") == [
            (99, line_numbers),
            (100, []),
        ]


@pytest.mark.parametrize(
    "rows", [[], [(1, FOOTER), (2, None)]], ids=["no rows", "no repeats"]
)
def test_input_without_repeated_lines_is_unchanged(spark, rows):
    assert collect_sorted_tuples(drop_repeated_lines(table(spark, rows))) == rows


def test_report_matches_reference_sql(spark, sample_dir, tmp_path):
    table(spark, enumerate(EDGE_CASE_TEXTS)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for data_dir in (sample_dir, str(tmp_path)):
        assert_same_rows(
            collect_rows(repeated_lines(spark, data_dir)),
            run_sql(data_dir, sql.REPEATED_LINES_SQL),
        )
