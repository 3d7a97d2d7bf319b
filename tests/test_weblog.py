"""Test access log analyses and jobs. All log lines, including malformed ones, are synthetic."""

import random
from datetime import datetime

import pytest

from hexmill.operators import bots, weblog
from hexmill.operators.geolocation import geolocate_clients
from hexmill.plans import weblog as jobs
from hexmill.sources import schemas
from tests.support import (
    StreamInputDirectory,
    assert_rows_equal,
    timestamp_at,
    create_df,
    make_log_line,
    collect_rows,
)

LOG_LINE_PREFIX = "host.test - - [07/May/2024:23:05:09 -0200]"
LOG_TIMESTAMP = datetime.fromisoformat("2024-05-08T01:05:09Z")


@pytest.fixture
def log(spark):
    return lambda lines: create_df(
        spark, schemas.ACCESS_LOG, [(line, "a.log") for line in lines]
    )


def test_parses_fields_from_valid_lines(log):
    long_path = "/" + "a\\b" * 20_000
    fields_by_suffix = {
        '"PUT /a?b HTTP/1.1" 201 5 "-" "Agent" 0.04': (
            "PUT",
            "/a?b",
            201,
            "-",
            "Agent",
        ),
        '"GET /" 200': ("GET", "/", 200, None, None),
        '"GET /" 200 5 "" ""': ("GET", "/", 200, "", ""),
        r'"GET /\"q\"" 200 5 "a\" \"b" "c\\"': (
            "GET",
            r"/\"q\"",
            200,
            r"a\" \"b",
            r"c\\",
        ),
        '"GET /ż x" 404 5 "from" "cut sho': ("GET", "/ż", 404, None, None),
        '"GET /" 200 5 "🙂" "a\u2028b"': ("GET", "/", 200, "🙂", "a\u2028b"),
        f'"GET {long_path} HTTP/2" 200 5': ("GET", long_path, 200, None, None),
    }
    expected = [
        (
            f"{LOG_LINE_PREFIX} {suffix}",
            "host.test",
            7,
            23,
            LOG_TIMESTAMP,
            *fields,
            True,
            "a.log",
        )
        for suffix, fields in fields_by_suffix.items()
    ]
    assert_rows_equal(weblog.parse_requests(log(row[0] for row in expected)), expected)


def test_invalid_lines_keep_raw_text_with_null_fields(log):
    invalid_times = ["31/Apr/2024:10:00:00 +0000", "07/May/2024:24:00:00 +0000"]
    invalid_times += [
        "07/MAY/2024:10:00:00 +0000",
        "7/May/2024:10:00:00 +0000",
        "07/May/2024:10:00:00",
    ]
    lines = ["", "-- log reopened --", f" {make_log_line()}", make_log_line()[:50]]
    lines += [make_log_line(time=time) for time in invalid_times]
    lines += [
        make_log_line(request=request)
        for request in ("", "-", "GET", "GET ", "GET  /", "get /")
    ]
    lines += [make_log_line(status=status) for status in (20, 2000, "20x")]
    expected = [(line, *[None] * 9, False, "a.log") for line in lines]
    assert_rows_equal(weblog.parse_requests(log(lines)), expected)


def test_top_domains_breaks_ties_lexicographically(log):
    hosts = ["b.test", "a.test", "Z.test", "top.test", "top.test", "www.own.example"]
    log_df = log(make_log_line(referrer=f"http://{host}/") for host in hosts)
    expected = [("top.test", 2), ("Z.test", 1), ("a.test", 1)]
    assert_rows_equal(
        weblog.top_domains(log_df, "own.example", k=3), expected, ordered=True
    )


def test_platform_shares_are_relative_to_top_k_total(log):
    log_df = log(["(A 1) (A 1)", "(A 1) (B 2)", "(C 3)"])
    expected = [("A 1", 3, 75.0), ("B 2", 1, 25.0)]
    assert_rows_equal(weblog.top_platforms(log_df, k=2), expected, ordered=True)


def test_client_is_high_volume_only_above_threshold(log):
    lines = [make_log_line("10.0.0.1")] * 100 + [make_log_line("10.0.0.2")] * 99
    lines += [make_log_line("10.0.0.2", agent="Bingbot")] * 2 + [""] * 199
    assert_rows_equal(weblog.bot_share_by_volume(log(lines)), [(101, 400, 25.25)])
    assert_rows_equal(weblog.bot_share_by_agent(log(lines)), [(2, 400, 0.5)])
    crosstab_cells = [(False, False, 100), (False, True, 99), (True, True, 2)]
    expected = [(*cell, 1, 100 * cell[2] / 201) for cell in crosstab_cells]
    assert_rows_equal(weblog.bot_methods_compared(log(lines)), expected)


def test_analyses_handle_empty_log(log):
    empty_df = log([])
    assert_rows_equal(weblog.bot_share_by_agent(empty_df), [(0, 0, None)])
    assert_rows_equal(weblog.bot_share_by_volume(empty_df), [(0, 0, None)])
    assert_rows_equal(weblog.heavy_hitter_clients(empty_df), [])
    assert_rows_equal(
        weblog.distinct_clients(weblog.daily_client_sketches(empty_df)), [("all", 0, 0)]
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(log):
    lines = [make_log_line(f"client{n}") for n in range(40_000)]
    lines += [make_log_line("heavy")] * 204 + [make_log_line("light")] * 160
    random.Random(1).shuffle(lines)
    ((ip, hits, total),) = collect_rows(weblog.heavy_hitter_clients(log(lines)))
    assert (ip, total) == ("heavy", len(lines))
    assert abs(hits - 204) <= 0.001 * total


def test_geolocation_matches_brute_force_range_lookup(spark):
    rng = random.Random(2)
    ranges, start = [], 0
    for latitude in range(300):
        end = start + rng.choice([0, 3, 255, 4_095, 4_096, 70_000, 9_000_000])
        ranges.append((start, end, f"{latitude}, -0.5 "))
        start = end + rng.choice([1, 1, 2, 500])
    ranges.append((start, 2**32 - 1, "1e1,-.5"))
    ip_numbers = {
        n
        for low, high, _ in ranges
        for n in (max(low - 1, 0), low, (low + high) // 2, high)
    }
    ip_by_number = {n: ".".join(map(str, n.to_bytes(4))) for n in ip_numbers}
    expected = [
        (ip_by_number[n], float(loc.split(",")[0]), -0.5)
        for n in ip_numbers
        for low, high, loc in ranges
        if low <= n <= high
    ]
    clients_df = create_df(
        spark, "ip string", [(ip,) for ip in [*ip_by_number.values(), "::1"]]
    )
    assert_rows_equal(
        geolocate_clients(clients_df, create_df(spark, schemas.IP_RANGES, ranges)),
        expected,
    )


def test_geolocation_ignores_invalid_coordinates(spark):
    invalid_locations = [None, "", "unknown", "1.5", "1,2,3", "1,", "NaN,2"]
    ranges_df = create_df(
        spark,
        schemas.IP_RANGES,
        [(n, n, loc) for n, loc in enumerate(invalid_locations)],
    )
    clients_df = create_df(
        spark, "ip string", [(f"0.0.0.{n}",) for n in range(len(invalid_locations))]
    )
    assert_rows_equal(geolocate_clients(clients_df, ranges_df), [])


def test_report_quarantines_invalid_lines_and_overwrites_on_rerun(
    spark, tmp_path, output
):
    logs = StreamInputDirectory(tmp_path / "logs")
    ranges = StreamInputDirectory(tmp_path / "ranges", schemas.IP_RANGES)
    ranges.deliver([(10 << 24, 11 << 24, "1.5,2.5")])
    line = make_log_line(
        request="GET /a.png", referrer="http://a.test", agent="Bingbot (Sys 1)"
    )
    for _ in range(2):
        logs.deliver([line, "junk"])
        store = jobs.report(spark, logs.path, ranges.path, output, "own.example")
    assert_rows_equal(store.read("domains"), [("a.test", 2)])
    assert_rows_equal(store.read("extensions"), [("png", 2)])
    assert_rows_equal(store.read("platforms"), [("Sys 1", 2, 100.0)])
    assert_rows_equal(store.read("statuses"), [(7, 13, 200, 2)])
    assert_rows_equal(
        store.read("bots"), [(2, 4, 50.0, "agent"), (0, 4, 0.0, "volume")]
    )
    assert_rows_equal(store.read("locations"), [("10.0.0.1", 1.5, 2.5)])
    rejected_df = store.read("rejected_lines").selectExpr(
        "right(log_file, 8)", "line", "copies"
    )
    assert_rows_equal(rejected_df, [("0001.log", "junk", 1), ("0002.log", "junk", 1)])


def test_client_sketches_merge_across_loads_without_double_counting_files(
    spark, output
):
    def load_log_file(file, day, clients):
        lines = [
            (make_log_line(ip, f"0{day}/May/2024:12:00:00 +0000"), file)
            for ip in clients
        ]
        return jobs.sketch_clients(create_df(spark, schemas.ACCESS_LOG, lines), output)

    load_log_file("web0/1.log", 1, "ab")
    load_log_file("web0/2.log", 2, "x")
    load_log_file("web1/2.log", 2, "bc")
    store = load_log_file("web1/2.log", 2, "bcc")
    expected = [("2024-05-01", 2, 2), ("2024-05-02", 4, 3), ("all", 6, 4)]
    assert_rows_equal(store.read("distinct_clients"), expected)


def test_session_ends_only_when_gap_exceeds_30_minutes(log):
    def make_line(time_of_day, path, agent="Browser/1"):
        return make_log_line(
            "a", f"01/Nov/2024:{time_of_day} +0000", f"GET {path} HTTP/1.1", agent=agent
        )

    lines = [
        make_line("00:10:00", "/b"),
        make_line("00:10:00", "/a"),
        make_line("00:40:00", "/c", "Googlebot"),
    ]
    expected = [
        ("a", timestamp_at(600), timestamp_at(2400), "/a", "/c", 3, True),
        ("a", timestamp_at(4201), timestamp_at(4201), "/d", "/d", 1, False),
    ]
    assert_rows_equal(
        weblog.sessionize_requests(log([*lines, make_line("01:10:01", "/d"), "junk"])),
        expected,
    )


def test_map_grid_aggregates_geolocated_clients_by_cell(spark, log):
    lines = [
        make_log_line("0.0.0.1"),
        make_log_line("0.0.0.1", agent="Bingbot"),
        make_log_line("0.0.0.2"),
    ]
    ranges_df = create_df(
        spark, schemas.IP_RANGES, [(1, 1, "-0.5,2.1"), (2, 3, "-0.1,2.9")]
    )
    assert_rows_equal(
        weblog.client_map_grid(log([*lines, make_log_line("0.0.0.9")]), ranges_df),
        [(-1, 2, 2, 3, 1)],
    )


def make_visit_log_lines(ip, minute, is_crawler, agent="Browser/1"):
    time = f"07/May/2024:13:{minute:02d}:00 +0000"
    if is_crawler:
        return [
            make_log_line(ip, time, f"GET {path}", agent=agent)
            for path in ("/robots.txt", "/a")
        ]
    return [
        make_log_line(ip, time, f"GET {path}", referrer="/")
        for path in ("/a", "/site.css")
    ]


def test_saved_model_detects_crawler_with_spoofed_user_agent(log, tmp_path, output):
    lines = [
        line
        for n in range(30)
        for line in make_visit_log_lines(f"bot{n}", n, True, "Bingbot")
    ]
    lines += [
        line for n in range(60) for line in make_visit_log_lines(f"person{n}", n, False)
    ]
    model_store = jobs.train_bot_model(log(lines), output)
    assert_rows_equal(model_store.read("quality"), [(90, 30, 1.0, 1.0, 1.0)])

    new_log_df = log(
        make_visit_log_lines("hidden", 0, True)
        + make_visit_log_lines("person", 0, False)
    )
    scores_df = jobs.score_bots(new_log_df, output, str(tmp_path / "scored")).read(
        "scores"
    )
    scores = {row.ip: row.score for row in scores_df.collect()}
    assert scores["hidden"] > 0.9 and scores["person"] < 0.1


def test_out_of_fold_scores_are_computed_without_labelled_bots(log):
    features_df = bots.build_client_features(
        log(make_visit_log_lines("a", 1, False) + make_visit_log_lines("b", 2, True))
    )
    assert all(
        0 < row.score <= 0.5
        for row in bots.compute_out_of_fold_scores(features_df).collect()
    )
