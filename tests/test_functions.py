"""Unit tests for column expressions, using hand-picked inputs."""

import json
from datetime import UTC, date, datetime
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, parse_json

from gondola.functions import json_values, local_time, retail, text, web
from gondola.sources.sinks import folder_name
from tests.support.rows import collect_rows
from tests.support.tables import create_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts ``column_fn`` maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases: dict, data_type: str = "string") -> None:
        input_df = create_df(spark, f"given {data_type}", [(value,) for value in cases])
        results = collect_rows(
            input_df.select("given", column_fn(F.col("given")).alias("got"))
        )
        assert {row["given"]: row["got"] for row in results} == cases

    return assert_cases


def with_parsed_json(column_fn):
    return lambda col: column_fn(parse_json(col))


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def test_as_string_accepts_only_json_strings(check):
    invalid = dict.fromkeys(["12", "true", "null", "[]", "{}", "1e400"])
    check(
        with_parsed_json(json_values.as_string),
        {'" ñ "': " ñ ", '""': "", '"null"': "null", **invalid},
    )


def test_as_integer_accepts_only_whole_numbers_within_64_bits(check):
    numbers = {
        "15": 15,
        "15.0": 15,
        "1500.00": 1500,
        "1.5e1": 15,
        "-0.0": 0,
        "true": 1,
        "false": 0,
    }
    limits = {
        str(2**63 - 1): 2**63 - 1,
        f"{2**63 - 1}.0": 2**63 - 1,
        f'"{-(2**63)}"': -(2**63),
    }
    strings = {'"015"': 15, '"\\n+15\\u00a0"': 15, '"-1"': -1}
    invalid = [
        "15.5",
        "1e-1",
        "1e400",
        "9.223372036854775808e18",
        str(2**63),
        f'"{2**63}"',
        "null",
        "[1]",
    ]
    invalid += ['"15.000"', '"1 5"', '""', '"1e2"', '"٣"', "15.0000000000000000001"]
    check(
        with_parsed_json(json_values.as_integer),
        {**numbers, **limits, **strings, **dict.fromkeys(invalid)},
    )


def test_as_identifier_casts_to_string(check):
    check(
        with_parsed_json(json_values.as_identifier),
        {"7": "7", "7.0": "7", '" 07"': " 07", "true": "1", "7.5": None},
    )


def test_as_time_parses_iso_strings_and_epoch_seconds(check):
    invalid = [
        '"2025"',
        '"2024-07-01"',
        '"2024-02-30T10:00:00"',
        '"2024-07-01T25:00:00"',
        '"now"',
        "true",
        "1e30",
    ]
    cases = {
        '"2024-07-01T10:00:00"': utc_datetime(2024, 7, 1, 14),
        '"2024-12-01 10:00"': utc_datetime(2024, 12, 1, 13),
        '"2024-03-23T23:30:00"': utc_datetime(2024, 3, 24, 2, 30),
        '"2024-07-01T10:00:00.25+0530"': utc_datetime(2024, 7, 1, 4, 30, 0, 250_000),
        '"2024-07-01T10:00Z"': utc_datetime(2024, 7, 1, 10),
        "86400.5": utc_datetime(1970, 1, 2, 0, 0, 0, 500_000),
    }
    check(with_parsed_json(json_values.as_time), {**cases, **dict.fromkeys(invalid)})


def test_merge_json_fields_overwrites_keys_and_skips_non_objects(check):
    cases = {
        '{"z":"}","a":{}}': '{"z":"}","a":{},"tag":"ñ"}',
        '{"a":null,"tag":null}': '{"a":null,"tag":"ñ"}',
        "{}": '{"tag":"ñ"}',
        "[1]": "[1]",
        "null": "null",
    }
    check(
        lambda col: json_values.merge_json_fields(parse_json(col), col, tag=lit("ñ")),
        cases,
    )


def test_iso_timestamp_uses_dst_aware_utc_offset(check):
    cases = {
        utc_datetime(2024, 7, 1, 18, 21, 52): "2024-07-01T14:21:52-04:00",
        utc_datetime(2024, 12, 1, 18, 21, 52, 100): "2024-12-01T15:21:52.000100-03:00",
        utc_datetime(2024, 3, 24, 3, 30): "2024-03-23T23:30:00-04:00",
        None: None,
    }
    check(local_time.iso_timestamp, cases, "timestamp")


def test_local_week_starts_on_monday(check):
    cases = {
        utc_datetime(2024, 7, 1, 3, 59): date(2024, 6, 24),
        utc_datetime(2024, 7, 1, 4): date(2024, 7, 1),
    }
    check(local_time.local_week, cases, "timestamp")


def test_parse_file_stamp_rejects_nonexistent_local_times(check):
    invalid = [
        "2024-10-06_00-30-00",
        "2024-02-30_10-00-00",
        "2024-07-01_10-00-60",
        "0000-01-01_00-00-00",
        "",
    ]
    check(
        local_time.parse_file_stamp,
        {
            "2024-03-23_23-30-00": utc_datetime(2024, 3, 24, 2, 30),
            **dict.fromkeys(invalid),
        },
    )


def test_label_to_int_parses_pagination_labels(check):
    check(
        text.label_to_int,
        {
            "12": 12,
            "+3": 3,
            "0": 0,
            **dict.fromkeys(["...", ">", " 1", "1.0", "2147483648"]),
        },
    )


def test_tokens_ignore_case_accents_and_order(check):
    cases = {"ÑANDÚ 900ml ml": ["900", "ml", "nandu"], "ñandu": ["nandu"], "🧉": []}
    check(lambda name: text.extract_tokens(text.normalize_text(name)), cases)


def test_parse_price_accepts_only_well_formed_labels(check):
    cases = {"Gs. 18.500": 18500.0, "gs 1.000.000,5": 1000000.5, "₲950": 950.0}
    check(
        retail.parse_price,
        {
            **cases,
            **dict.fromkeys(["Consultar", "", "2 x 9.000", "18.50", "-5", "9" * 16]),
        },
    )


def test_pack_size_uses_last_match_in_title(check):
    cases = {
        "Agua 6 x 350 ml": "2.1 l",
        "Pack 2 kg 12UN.": "12.0 un",
        "Vino 1,5lt": "1.5 l",
        "Caja x 500 gr": "0.5 kg",
        "Bolsa 1,5 x 2 kg": "2.0 kg",
        "5 latas": "",
    }
    check(
        lambda title: concat_ws(
            " ", *retail.parse_pack_size(retail.extract_pack_size(title))
        ),
        cases,
    )


def test_barcodes_require_valid_check_digit(check):
    invalid = [
        "4006381333932",
        "0000000000000",
        "400638133393",
        "4006381333931\n",
        "junk",
    ]
    check(
        retail.is_usable_barcode,
        {"4006381333931": True, **dict.fromkeys(invalid, False)},
    )


def test_folder_names_are_ascii_and_collision_free(check):
    cases = {"Shop_1-a.b": "Shop_1-a.b", "Híper */~": "H~C3~ADper+~2A~2F~7E"}
    check(
        folder_name,
        {
            **cases,
            **{name: sha256(name.encode()).hexdigest() for name in ("", "ñ" * 40)},
        },
    )


def test_builds_pagination_urls(check):
    cases = {
        "café & té~": "b?take=24&skip=48&classificationName=caf%C3%A9+%26+t%C3%A9%7E"
    }
    check(lambda slug: web.offset_url(lit("b"), slug, lit(3)), cases)
    cases = {
        "/c": "/c?pageindex=2",
        "/c?a=1#top": "/c?a=1&pageindex=2",
        "/c#a?b": "/c?pageindex=2",
    }
    check(lambda url: web.page_url(url, lit(2)), cases)


def test_category_payload_batches_two_operations(spark):
    payload = (
        spark.range(1)
        .select(web.category_payload(lit(None).cast("string"), lit("ñ")))
        .first()[0]
    )
    tree_op, home_op = json.loads(payload)
    assert (tree_op["operationName"], home_op["operationName"]) == (
        "GetCategoryTree",
        "getDynamicHome",
    )
    assert tree_op["variables"] == {
        "getCategoryInput": {"clientId": None, "storeReference": "ñ"}
    }
    assert tree_op["query"].count("{") == tree_op["query"].count("}")
