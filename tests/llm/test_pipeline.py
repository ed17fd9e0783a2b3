import base64
import json
import random
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from gondola.llm.bpe import ByteBpeTokenizer
from gondola.llm.tables import SCHEMAS
from gondola.workspace import stage
from tests.llm.corpora import (
    apply_random_edits,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support.rows import collect_rows, collect_sorted_tuples


def write_tables(spark, data_dir, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        table(spark, rows, SCHEMAS[name]).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict[str, list[dict]]:
    """Return each pipeline stage's output rows, keyed by stage name. The toxic text and password are synthetic."""
    rng = random.Random(13)
    texts = {
        doc_id: random_text(rng, 120)
        + " you stupid worthless idiot" * (doc_id % 5 == 0)
        for doc_id in range(200)
    }
    texts |= {
        201: texts[1],
        202: apply_random_edits(rng, texts[2], 1),
        203: "password = hunter22 here",
        204: None,
        206: "",
    }
    texts[207] = random_text(rng, 30_000)
    docs = [
        (doc_id, text, None, "ab"[doc_id < 200], len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs += [docs[3], (None, random_text(rng, 9), "en", None, None)]
    labels = [(doc_id, None, int(doc_id % 5 == 0)) for doc_id in range(150)]
    data_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), labels=labels)
    df = table(spark, docs, SCHEMAS["documents"])
    results = {}
    for name, apply_stage in corpus_pipeline.STAGES:
        df = stage(apply_stage(spark, with_clashing_columns(df), data_dir))
        results[name] = collect_rows(df)
    return results


def count_doc_ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_toxicity_stage_drops_only_toxic_documents(outputs):
    assert count_doc_ids(outputs["toxicity"]) == Counter(
        [3, None, *(doc_id for doc_id in range(208) if doc_id % 5)]
    )


def test_near_duplicates_stage_drops_only_duplicates(outputs):
    assert count_doc_ids(outputs["near_duplicates"]) == count_doc_ids(
        outputs["toxicity"]
    ) - Counter([3, 201, 202])


def test_secrets_stage_redacts_only_the_secret(outputs):
    changed_rows = [
        row for row in outputs["secrets"] if row not in outputs["near_duplicates"]
    ]
    assert count_doc_ids(outputs["secrets"]) == count_doc_ids(
        outputs["near_duplicates"]
    )
    assert changed_rows == [
        {
            "doc_id": 203,
            "text": "password = [SECRET] here",
            "lang": None,
            "source": "a",
            "n_chars": 24,
        }
    ]


def test_mixing_stage_upsamples_sources_to_targets(outputs):
    # The sources have 30,004, 19,200 and 9 words. The last is capped; the others are upsampled 1.76x and 1.10x.
    source_counts = Counter(row["source"] for row in outputs["mixing"])
    assert all(row in outputs["secrets"] for row in outputs["mixing"])
    assert (
        source_counts["a"] in (7, 8)
        and source_counts["b"] in (175, 176)
        and source_counts[None] == 2
    )


def test_tokenization_output_decodes_to_mixed_texts(outputs):
    token_ids = [
        np.frombuffer(row["packed_ids"], "<i4") for row in outputs["tokenization"]
    ]
    decoded = ByteBpeTokenizer().decode(pa.array(token_ids)).to_pylist()
    assert Counter(decoded) == Counter(row["text"] or "" for row in outputs["mixing"])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(
        spark, write_tables(spark, tmp_path, documents=[], labels=[])
    ).isEmpty()


def test_private_keys_are_fully_redacted(spark):
    # The keys are random bytes generated for this test, not real credentials.
    body = "\n".join(
        textwrap.wrap(base64.b64encode(random.Random(17).randbytes(1_190)).decode(), 64)
    )
    begin = "-----BEGIN RSA PRIVATE KEY-----"
    end = "-----END RSA PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF00FF00FF00FF\n"
    plain_key = f"{begin}\n{body}\n{end}"
    encrypted_key = f"{begin}\n{headers}\n{body}\n{end}"
    pgp_key = (
        f"-----BEGIN PGP PRIVATE KEY BLOCK-----\nVersion: Made up 1.0\n\n{body}\n=AbC1"
    )
    encoders = [
        lambda key: key,
        lambda key: json.dumps(key)[1:-1].replace("/", "\\/"),
        lambda key: json.dumps(json.dumps(key.replace("\n", "\r\n")))[3:-3],
        *[
            lambda key, separator=separator: key.replace("\n", separator)
            for separator in ('\\n" +\n  "', "\n# ", "<br>\n")
        ],
    ]
    keys = [
        encode(key)
        for encode in encoders
        for key in (
            plain_key,
            encrypted_key,
            plain_key[:300],
            encrypted_key[:700],
            pgp_key,
        )
    ]
    keys += [encrypted_key[:700].replace("\n", " "), begin + f"\n{body}" * 2_000]
    expected = {
        f'The key "{key}" has leaked.': 'The key "[SECRET]" has leaked.' for key in keys
    }
    expected |= {
        plain_key[:-40]: "[SECRET]",
        f"{begin} opens a key. " * 20_000: "[SECRET] opens a key. " * 20_000,
    }
    docs_df = table(
        spark,
        [(doc_id, text, None, None, None) for doc_id, text in enumerate(expected)],
        SCHEMAS["documents"],
    )
    assert collect_sorted_tuples(
        corpus_pipeline.redact(spark, docs_df, ""), "doc_id", "text"
    ) == list(enumerate(expected.values()))
