import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gondola.llm.queries import secret_report
from gondola.llm.secret_scan import (
    DEFAULT_RULES,
    Rule,
    find_candidate_blocks,
    find_secrets,
    redact_secrets,
    build_trigram_index,
    build_trigram_postings,
)
from gondola.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    AnyOf,
    build_trigram_query,
    trigrams_in,
)
from tests.llm.corpora import (
    assert_keeps_clashing_columns,
    table,
    with_clashing_columns,
)
from tests.support.rows import (
    assert_same_rows,
    collect_rows,
    read_table_rows,
    collect_sorted_tuples,
)

# All credentials in this file are synthetic test data.
HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "EXAMPLE0" * 2
TEXTS = [
    None,
    "",
    "a token, a secret and a password, but no value",
    f'😀é PassWord\' = "{HEX}" then API_KEY:{ACCESS} and apikey=abcdef',
    f"{HEX[:-1]} {ACCESS[:-1]} token=12345 {ACCESS.lower()} {HEX.upper()}",
    "token=token: abcdefgh",
    "to\u212aen=abcdefgh passwd\n=abcdefgh",
    f"{ACCESS}{ACCESS}x{HEX}{HEX}",
    "ü" * 200_000 + " secret=abcdef" * 3_000,
]


def reference_spans(text: str | None, whole_matches: bool = False) -> list[dict]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        {
            "kind": kind,
            "start": match.start(0 if whole_matches else group),
            "end": match.end(group),
        }
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


def matches_query(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(term, text) for term in query.terms
    )


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z0-9]+", AllOf(("aki", "kia"))),
        ("ab[cd]", AnyOf(("abc", "abd"))),
        ("abc.*(def)+(ghi)?", AllOf(("abc", "def"))),
        ("[0-9a-f]{24,}", MATCH_ALL),
        ("abc|x", MATCH_ALL),
        ("a[^b]c", MATCH_ALL),
        (r"\p{L}abc", MATCH_ALL),
        ("[a[b]]cde", MATCH_ALL),
    ],
)
def test_builds_trigram_query_from_regex(pattern, query):
    assert build_trigram_query(pattern) == query


_PATTERNS = st.recursive(
    st.sampled_from(["a", "Bc", "abc", "cabb", "[ab]", "[^a]", ".", "é"]),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("(?:{}|{})".format, inner, inner),
        st.builds(
            "({}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{1,3}"])
        ),
    ),
    max_leaves=6,
)


@settings(deadline=None, database=None, derandomize=True)
@given(_PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        build_trigram_query(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="aBbcé")),
    )


def test_candidate_blocks_contain_only_documents_with_required_trigrams(spark):
    docs_df = table(
        spark, [(0, "AKIA"), (1, "aki"), (63, "kia aki"), (64, "nothing"), (-1, "akia")]
    )
    query = build_trigram_query("AKIA[A-Z0-9]+")
    blocks_df = find_candidate_blocks(
        build_trigram_postings(docs_df, trigrams_in(query)), [query]
    )
    assert collect_sorted_tuples(blocks_df) == [(-1, [-(2**63)]), (0, [1 - 2**63])]


def test_full_index_contains_every_ascii_trigram_of_long_and_edge_case_texts(spark):
    texts = [
        None,
        "",
        "ab",
        "A\nb",
        "é😀abcédefg",
        *["x" * length + "AKIA" for length in range(4_090, 4_100)],
    ]
    expected = {}
    for doc_id, text in enumerate(texts):
        for trigram in re.findall(r"(?=([\x00-\x7f]{3}))", (text or "").lower()):
            expected[trigram] = expected.get(trigram, 0) | 1 << doc_id
    index_rows = collect_rows(
        build_trigram_index(with_clashing_columns(table(spark, enumerate(texts))))
    )
    assert {row["trigram"]: row["members"] for row in index_rows} == expected
    assert build_trigram_index(table(spark, [])).isEmpty()


def test_incrementally_saved_index_supports_new_rules(spark, tmp_path):
    docs_df = table(spark, [*enumerate(TEXTS), (None, TEXTS[3]), (20, "a PIN-1234")])
    for batch_df in (
        docs_df.where("doc_id < 5"),
        docs_df.where("doc_id >= 5 OR doc_id IS NULL"),
    ):
        build_trigram_index(batch_df).write.mode("append").parquet(str(tmp_path))
    index_df = spark.read.parquet(str(tmp_path))
    assert all(
        row["secrets"] == reference_spans(row["text"])
        for row in collect_rows(find_secrets(docs_df, index=index_df))
    )
    redacted_df = redact_secrets(docs_df, [Rule("pin", "PIN-[0-9]+")], "#", index_df)
    assert collect_sorted_tuples(redacted_df.where("doc_id = 20")) == [(20, "a #")]


def test_spans_match_reference_on_edge_cases(spark):
    rows = [
        *enumerate(TEXTS),
        (3, TEXTS[3]),
        (3, "same id, no secret"),
        (None, TEXTS[3]),
        (-(2**63), TEXTS[7]),
    ]
    actual = collect_rows(find_secrets(with_clashing_columns(table(spark, rows))))
    assert_keeps_clashing_columns(actual)
    assert len(actual) == len(rows)
    assert all(row["secrets"] == reference_spans(row["text"]) for row in actual)


def test_default_rules_detect_well_known_credential_formats(spark):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nTUFERQ==\n-----END RSA PRIVATE KEY-----"
    )
    secrets = [private_key, "ghp_" + "Z" * 36, "eyJZZZZZZZZ.eyJZZZZZZZZ.ZZZ", "hunter2"]
    text = "{} or {} or {} at https://me:{}@example.org:80/".format(*secrets)
    [row] = collect_rows(find_secrets(table(spark, [(1, text)])))
    assert [text[span["start"] : span["end"]] for span in row["secrets"]] == secrets


@pytest.mark.parametrize("rules", [[], [Rule("digits", "[0-9]+")], DEFAULT_RULES])
def test_find_secrets_handles_empty_input(spark, rules):
    assert find_secrets(table(spark, []), rules).isEmpty()


def test_redaction_merges_overlapping_spans_and_preserves_clean_texts(spark):
    docs_df = table(
        spark, [(1, f"😀 token={HEX}ZZ, {ACCESS}"), (2, "clean"), (3, None), (4, HEX)]
    )
    assert collect_sorted_tuples(redact_secrets(docs_df, marker="#")) == [
        (1, "😀 token=#, #"),
        (2, "clean"),
        (3, None),
        (4, "#"),
    ]


def test_redaction_preserves_byte_order_marks_and_handles_large_credential_dump(spark):
    line_template = "\ufeffé😀 token={}"
    docs_df = table(spark, [(1, line_template.format("abcdef") * 100_000)])
    assert collect_sorted_tuples(redact_secrets(docs_df, marker="#")) == [
        (1, line_template.format("#") * 100_000)
    ]


def test_report_matches_reference_and_uses_no_python_udfs(spark, sample_dir):
    def build_expected_row(doc: dict) -> dict:
        spans = reference_spans(doc["text"], whole_matches=True)
        serialized_spans = ",".join(
            "{kind}:{start}:{end}".format(**span) for span in spans
        )
        counts = {
            f"n_{kind}": sum(span["kind"] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        }
        return {
            "doc_id": doc["doc_id"],
            **counts,
            "base_sha256": hashlib.sha256(serialized_spans.encode()).hexdigest(),
        }

    report_df = secret_report(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas", report_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(
        collect_rows(report_df.drop("spans")),
        [build_expected_row(doc) for doc in read_table_rows(sample_dir, "documents")],
    )


def test_report_assignment_span_includes_name_but_min_length_applies_to_value(
    spark, tmp_path
):
    table(spark, [(1, f"😀 Token = '{HEX}' password=12345 {ACCESS}")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    serialized_spans = "assign:2:35,hex:11:35,access:52:72"
    expected = (
        1,
        1,
        1,
        1,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )
    assert collect_sorted_tuples(secret_report(spark, str(tmp_path))) == [expected]
