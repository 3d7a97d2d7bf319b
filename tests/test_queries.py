"""Test the standard queries against reference SQL or their documented guarantees."""

import json
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from hexmill.queries import (
    books,
    graph,
    graph_sql,
    weblog,
    weblog_sql,
)
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    assert_approx_quantile,
    collect_rows,
    query_duckdb_rows,
)


@pytest.fixture(scope="module", params=["sample", "odd"])
def tables(request, spark, data_dir, tmp_path_factory):
    if request.param == "sample":
        return data_dir
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


def test_distinct_client_estimates_are_within_tolerance(spark, data_dir):
    exact_rows = query_duckdb_rows(
        f"""SELECT coalesce(date::VARCHAR, 'all'), count(*), count(DISTINCT ip)
            FROM (SELECT ts::DATE AS date, ip FROM ({weblog_sql.VALID_REQUESTS}))
            GROUP BY ROLLUP (date)""",
        data_dir,
    )
    estimated_rows = collect_rows(weblog.estimated_clients(spark, data_dir))
    for actual, expected in zip(
        sorted(estimated_rows), sorted(exact_rows), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert abs(actual[2] - expected[2]) <= max(0.05 * expected[2], 2)


def test_reports_all_heavy_hitters_and_excludes_low_volume_clients(spark, data_dir):
    exact_counts = dict(
        query_duckdb_rows(
            f"SELECT ip, count(*) FROM ({weblog_sql.VALID_REQUESTS}) GROUP BY ip",
            data_dir,
        )
    )
    total = sum(exact_counts.values())
    heavy_hitters = collect_rows(weblog.heavy_clients(spark, data_dir))
    assert {ip for ip, n in exact_counts.items() if n > 0.005 * total} <= {
        row[0] for row in heavy_hitters
    }
    for ip, hits, reported_total in heavy_hitters:
        assert exact_counts[ip] >= 0.004 * total
        assert abs(hits - exact_counts[ip]) <= 0.001 * total
        assert reported_total == total


def test_bot_scores_rank_declared_bots_higher_and_are_deterministic(spark, data_dir):
    scored_rows = sorted(collect_rows(weblog.bot_scores(spark, data_dir)))
    clients_sql = f"SELECT ip, count(*), bool_or(named) FROM ({weblog_sql.VALID_REQUESTS}) GROUP BY ip"
    assert [row[:3] for row in scored_rows] == sorted(
        query_duckdb_rows(clients_sql, data_dir)
    )
    bot_scores = [
        score for _, _, is_declared_bot, score in scored_rows if is_declared_bot
    ]
    other_scores = [
        score for _, _, is_declared_bot, score in scored_rows if not is_declared_bot
    ]
    assert all(0 <= score <= 1 for score in bot_scores + other_scores)
    assert sum(bot > other for bot in bot_scores for other in other_scores) > 0.9 * len(
        bot_scores
    ) * len(other_scores)
    assert sorted(collect_rows(weblog.bot_scores(spark, data_dir))) == scored_rows


@pytest.mark.parametrize(
    ("query", "encodings"), [(books.encoded_updates, 1), (books.published_updates, 2)]
)
def test_messages_decode_to_updates_for_subscribed_symbols(
    spark, data_dir, query, encodings
):
    expected_updates = query_duckdb_rows(
        """SELECT book_seq, symbol, timestamp, coalesce(bids, []), coalesce(asks, []),
                  coalesce(reset, false)
           FROM order_books
           WHERE regexp_full_match(symbol, '(AAVE|AVAX|BAT|BCH|BTC|CRV|DOGE|DOT|ETH|GRT)/USD')
           ORDER BY book_seq""",
        data_dir,
    )
    messages = sorted(collect_rows(query(spark, data_dir)))
    for (book_seq, symbol, payload), expected in zip(
        messages, expected_updates, strict=True
    ):
        for _ in range(encodings):
            payload = json.loads(payload)
        assert list(payload) == ["symbol", "timestamp", "bids", "asks", "reset"]
        payload["timestamp"] = datetime.fromisoformat(payload["timestamp"])
        assert (book_seq, *payload.values()) == expected
        assert symbol == payload["symbol"]


def test_degree_quantiles_are_within_rank_error_bound(spark, data_dir):
    degrees = [
        degree for _, degree in query_duckdb_rows(graph_sql.LINK_COUNTS, data_dir)
    ]
    estimates = collect_rows(graph.degree_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (percentile, len(degrees)) for percentile in (10, 25, 50, 75, 90, 95, 99)
    ]
    for percentile, _, degree in estimates:
        assert_approx_quantile(degree, degrees, percentile / 100, 0.001)


def test_power_law_fits_sample_graph_better_than_exponential(spark, data_dir):
    outcomes = dict(
        collect_rows(
            graph.scale_free_verdict(spark, data_dir).select("test", "outcome")
        )
    )
    assert outcomes["versus_exponential"] == "power_law_better"


def test_predicted_types_exceed_accuracy_threshold(spark, data_dir):
    predictions = collect_rows(graph.predicted_types(spark, data_dir))
    pages = query_duckdb_rows("SELECT id, page_type FROM page_nodes", data_dir)
    assert sorted(row[:2] for row in predictions) == sorted(pages)
    confusion_matrix = defaultdict(Counter)
    for _, label, prediction in predictions:
        confusion_matrix[label][prediction] += 1
    unlabelled_counts = confusion_matrix.pop(None)
    assert set(unlabelled_counts) <= set(confusion_matrix)
    correct_count = sum(counts[label] for label, counts in confusion_matrix.items())
    assert correct_count > 0.85 * sum(
        counts.total() for counts in confusion_matrix.values()
    )
