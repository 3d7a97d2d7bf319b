"""Tests for column expressions on hand-picked inputs. The malformed values are synthetic."""

import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hexmill.functions import countries, messages, parsing, time, weblog
from tests.support import timestamp_at, create_df, collect_rows


def evaluate_column_function(spark, function, inputs, data_type="string"):
    df = create_df(spark, f"given {data_type}", [(value,) for value in inputs])
    return dict(
        collect_rows(df.select("given", function(F.col("given")).alias("result")))
    )


def assert_function_results(spark, function, cases, data_type="string"):
    assert evaluate_column_function(spark, function, cases, data_type) == cases


def test_parse_long(spark):
    invalid_cases = dict.fromkeys(
        [None, "", "1.0", "1e3", "7L", "\t7", "7\n", str(2**63), "٣"]
    )
    valid_cases = {" 42 ": 42, "-7": -7, str(2**63 - 1): 2**63 - 1}
    assert_function_results(spark, parsing.parse_long, valid_cases | invalid_cases)


def test_parse_double(spark):
    invalid_cases = dict.fromkeys(
        [None, "", ".", "NaN", "Infinity", "12,5", "1e999", "1d", "0x1p3"]
    )
    valid_cases = {" 17.0 ": 17.0, "3.2e-05": 3.2e-05, "-.5": -0.5, "+5.": 5.0}
    assert_function_results(spark, parsing.parse_double, valid_cases | invalid_cases)


def test_parse_decimal_comma(spark):
    cases = {
        "12,5": 12.5,
        "\t6\u00a0": 6.0,
        "25,65 est.": None,
        "1,2,3": None,
        None: None,
    }
    assert_function_results(spark, parsing.parse_decimal_comma, cases)


def test_parse_instant(spark):
    valid_cases = {
        "2022-05-29T10:15:00+05:30": "2022-05-29T04:45:00Z",
        "2022-05-29T10:15:00-0700": "2022-05-29T17:15:00Z",
        "2022-05-29T10:15:00.1234567Z": "2022-05-29T10:15:00.123456Z",
        "2022-05-29T10:15:00": "2022-05-29T10:15:00Z",
        "2022-05-29T10:15+02": "2022-05-29T08:15:00Z",
        "2024-02-29T10:15": "2024-02-29T10:15:00Z",
        "20240101T000000Z": "2024-01-01T00:00:00Z",
        "20240101T100007,25-0130": "2024-01-01T11:30:07.25Z",
        "20240101T1000": "2024-01-01T10:00:00Z",
        "2024-01-01T00:00:00,5Z": "2024-01-01T00:00:00.5Z",
    }
    invalid_inputs = [None, "", "now", "2022", "2022-05-29", "2022-05-32T10:00:00Z"]
    invalid_inputs += [
        "2023-02-29T10:00:00Z",
        "2022-05-29T25:00:00Z",
        "2022-05-29T10:00:00 CET",
    ]
    cases = {
        text: datetime.fromisoformat(expected) for text, expected in valid_cases.items()
    }
    assert_function_results(
        spark, parsing.parse_instant, cases | dict.fromkeys(invalid_inputs)
    )


def test_time_functions_use_utc_including_before_epoch(spark):
    pre_epoch = datetime.fromisoformat("1969-12-31T23:59:59.5Z")
    hour_cases = {
        timestamp_at(3599.9): timestamp_at(0),
        pre_epoch: datetime.fromisoformat("1969-12-31T23:00:00Z"),
    }
    assert_function_results(
        spark,
        lambda column: time.floor_time(column, time.HOUR),
        hour_cases,
        "timestamp",
    )
    date_cases = {
        timestamp: timestamp.date()
        for timestamp in (timestamp_at(-1), timestamp_at(3600), pre_epoch)
    }
    assert_function_results(spark, time.utc_date, date_cases, "timestamp")


def test_country_key_applies_all_normalization_rules(spark):
    cases = {
        " A & B\t": "A and B",
        "Bahoria, The ": "Bahoria",
        "Central Rep.": "Central Republic",
        "Korea, North": "North Korea",
        "Korea, South ": "South Korea",
        "X Is.": "X Island",
        "X Islands": "X Island",
        "X Is": "X Island",
        "X Is  Minor": "X IslandMinor",
        "Isle of X": "Isle of X",
        "Congo, Upper\nRep.": "Congo",
        "Micronesia, Outer": "Micronesia",
        "\u2003CONGO, Évor\u00a0": "CONGO, Évor",
        None: None,
    }
    assert_function_results(spark, countries.country_key, cases)


def test_continent_uses_first_matching_rule(spark):
    cases = {
        "ASIA (EX. NEAR EAST) ": "Asia",
        "NEAR EAST": "Africa",
        "BALTICS": "Europe",
        "Western Europe": "Other",
        "": "Other",
        None: None,
    }
    assert_function_results(spark, countries.continent, cases)


def test_extracts_external_domains(spark):
    cases = {
        '"https://www.x.co.test/a" http://second.test': ["co.test"],
        "http://192.0.2.44:80/": ["2.44"],
        "http://a..Big.test./": ["Big.test"],
        "http://localhost/ http://second.test": [None],
        "HTTP://loud.test": [None],
        "http://other.test/?from=own.example": None,
    }
    assert_function_results(
        spark, lambda line: weblog.extract_external_domains(line, "own.example"), cases
    )
    all_urls_cases = {"http://a.test/x https://w.b.test": ["a.test", "b.test"]}
    assert_function_results(
        spark,
        lambda line: weblog.extract_external_domains(line, "own.example", True),
        all_urls_cases,
    )


def test_extracts_file_extensions(spark):
    mention_cases = {
        "first steps": ["eps"],
        "a.png.thumb.jpg": ["png", "jpg"],
        "a.tiff b.tif": ["tiff", "tif"],
        "a.PNG a.pngé a.gif2 a.bmp_": [],
    }
    assert_function_results(spark, weblog.mentioned_extensions, mention_cases)
    path_cases = {
        "/a.png?b.jpg": "png",
        "/a.gif#top": "gif",
        "/a?b.jpg": None,
        "png": None,
    }
    assert_function_results(spark, weblog.requested_extension, path_cases)


def test_extracts_platforms(spark):
    cases = {
        "A (Sys 7.2; W64) B (no digit) (//Droid 5 x": ["Sys 7.2; W64", "Droid 5"],
        "(7) (7a) (a (b 2) 3)": ["a (b 2"],
        "": [],
    }
    assert_function_results(spark, weblog.platforms, cases)


def test_crawler_names_match_as_case_sensitive_substrings(spark):
    cases = {
        "cURL": True,
        "xxBingbotxx": True,
        "bingbot curl": False,
        "Googlebo": False,
    }
    assert_function_results(spark, weblog.names_crawler, cases)
    metacharacter_cases = {"a^b": True, "x]": True, "ab": False}
    assert_function_results(
        spark, lambda line: weblog.names_crawler(line, ["^b", "]"]), metacharacter_cases
    )
    with pytest.raises(ValueError, match="at least one word"):
        weblog.names_crawler(F.lit(""), [])


def test_ipv4_extraction_matches_reference_regex_on_random_input(spark):
    rng = random.Random(1)
    tokens = ["0", "1", "25", "255", "256", "300", "04", ".", ".", ".", ".", ".", " "]
    lines = {"".join(rng.choices(tokens, k=60)) for _ in range(2_000)} | {"10.1.2.300"}
    octet_pattern = f"(?:{'|'.join(map(str, range(255, -1, -1)))})"
    ipv4_regex = re.compile(r"\.".join([octet_pattern] * 4))
    cases = {line: ipv4_regex.findall(line) for line in lines}
    assert cases["10.1.2.300"] == ["10.1.2.30"] and sum(map(len, cases.values())) > 100
    assert_function_results(spark, weblog.addresses, cases)


def test_converts_ipv4_address_to_integer(spark):
    invalid_cases = dict.fromkeys(
        ["1.2.3", "1.2.3.04", "1.2.3.256", "::1", "host.a.b.test"]
    )
    assert_function_results(
        spark,
        weblog.address_number,
        {"0.0.1.2": 258, "255.255.255.255": 2**32 - 1, **invalid_cases},
    )


def test_json_decoding_is_strict(spark):
    invalid_inputs = [
        '{"n": 1} x',
        '{"n": 1}}',
        '{"n": 1}, {"n": 2}',
        '[{"n": 1}]',
        "{'n': 1}",
        '{"n": 1',
    ]
    invalid_inputs += ['{"n": "1"}', '{"n": "NaN"}', "null", "", None]
    cases = {
        ' {"n": 1, "more": []} ': {"n": 1.0},
        "{}": {"n": None},
        **dict.fromkeys(invalid_inputs),
    }
    assert_function_results(
        spark, lambda text: messages.decode_json(text, "struct<n: double>"), cases
    )


def test_json_quote_unquote_round_trip(spark):
    texts = ["", "[x]", 'a "b" \\ c', "line\nbreak", "żółć 🙂"]
    cases = {text: text for text in texts}
    assert_function_results(
        spark, lambda text: messages.unquote_json(messages.quote_json(text)), cases
    )
