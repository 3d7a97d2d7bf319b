"""Test graph algorithms against reference implementations on small graphs."""

import hashlib
import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from hexmill.operators.graph import components, degrees, page_types, pagerank
from hexmill.operators.graph.model import Graph, NotConvergedError
from hexmill.operators.graph.scale_free import scale_free_test
from hexmill.operators.graph.spread import simulate_reach
from hexmill.operators.graph.tail_models import fit_log_probabilities
from hexmill.plans import graph as jobs
from hexmill.sources import schemas
from tests.support import assert_rows_equal, create_df, collect_rows

PAGE_IDS = range(-5, 45)


def make_edge_case_links():
    """Return links that include a hub, a cycle, self-loops, duplicates and a dangling endpoint."""
    rng = random.Random(4)
    links = [(rng.randrange(30), rng.randrange(30)) for _ in range(25)]
    links += [(3, dst) for dst in range(-5, 20)] + [(3, 4)] * 9
    return [*links, (31, 32), (32, 33), (33, 31), (34, 34), (35, 99), (99, 36)]


def filter_internal_links(links):
    return [(src, dst) for src, dst in links if src in PAGE_IDS and dst in PAGE_IDS]


def build_undirected_adjacency(links):
    adjacency = defaultdict(set)
    for src, dst in filter_internal_links(links):
        if src != dst:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    return adjacency


@pytest.fixture
def graph_of(spark):
    def build_graph(links, pages=PAGE_IDS):
        node_rows = [
            page if isinstance(page, tuple) else (page, None, None) for page in pages
        ]
        edges_df = create_df(spark, "src bigint, dst bigint", list(links))
        return Graph(create_df(spark, schemas.PAGE_NODES, node_rows), edges_df)

    return build_graph


@pytest.fixture
def frequencies_of(spark):
    return lambda values: create_df(
        spark, "degree bigint, n bigint", list(Counter(values).items())
    )


def test_connected_components_match_depth_first_search(graph_of):
    links = [*make_edge_case_links(), *pairwise(range(37, 44))]
    adjacency = build_undirected_adjacency(links)
    labels = {}
    for root in PAGE_IDS:
        stack = [root]
        while stack:
            if (page := stack.pop()) not in labels:
                labels[page] = root
                stack += adjacency[page]
    components_df = components.connected_components(graph_of(links))
    assert_rows_equal(components_df, list(labels.items()))


def test_long_chain_converges_quickly_and_raises_if_max_steps_too_low(graph_of):
    chain = graph_of(pairwise(range(300)), range(300))
    components_df = components.connected_components(chain, max_steps=12)
    assert_rows_equal(components.count_components(components_df), [(1, True)])
    with pytest.raises(NotConvergedError, match="after 2 steps"):
        components.connected_components(chain, max_steps=2)


def test_subgraph_connectivity_ignores_paths_through_other_page_types(graph_of):
    pages = [(1, None, "a"), (2, None, "b"), (3, None, "a"), (4, None, "b")]
    graph = graph_of([(1, 2), (2, 3), (4, 2)], pages)
    connectivity_df = components.subgraph_connectivity(
        graph, "page_type", ["a", "b", "absent"]
    )
    assert_rows_equal(
        connectivity_df, [("a", 2, False), ("b", 1, True), ("absent", 0, False)]
    )


def test_algorithms_handle_graph_without_nodes(graph_of):
    graph = graph_of([(1, 2)], [])
    assert_rows_equal(graph.size(), [(0, 1)])
    assert_rows_equal(components.connectivity(graph), [(0, False)])
    assert_rows_equal(pagerank.pagerank(graph), [])
    assert_rows_equal(simulate_reach(graph, steps=1), [])
    assert_rows_equal(page_types.predict_page_types(graph), [])


def compute_reference_pagerank(links):
    out_degrees = Counter(src for src, _ in links)
    deltas = dict.fromkeys(PAGE_IDS, 0.15)
    ranks = Counter()
    while deltas:
        ranks.update(deltas)
        active_deltas = {
            page: delta for page, delta in deltas.items() if round(delta, 12) > 0.01
        }
        deltas = Counter()
        for src, dst in links:
            if src in active_deltas:
                deltas[dst] += 0.85 * active_deltas[src] / out_degrees[src]
    return {page: rank * len(PAGE_IDS) / ranks.total() for page, rank in ranks.items()}


def test_pagerank_matches_reference_implementation(graph_of, any_group_size):
    ranks_df = pagerank.pagerank(graph_of(make_edge_case_links())).select(
        "id", "pagerank"
    )
    assert_rows_equal(
        ranks_df,
        list(
            compute_reference_pagerank(
                filter_internal_links(make_edge_case_links())
            ).items()
        ),
    )


def test_undirected_pagerank_counts_each_neighbor_once(graph_of):
    adjacency = build_undirected_adjacency(make_edge_case_links())
    ranks = compute_reference_pagerank(
        [(src, dst) for src in adjacency for dst in adjacency[src]]
    )
    expected = [(page, len(adjacency[page]), rank) for page, rank in ranks.items()]
    assert_rows_equal(
        pagerank.undirected_pagerank(graph_of(make_edge_case_links())), expected
    )


def test_pagerank_raises_when_not_converged(graph_of):
    with pytest.raises(NotConvergedError, match="after 3 iterations"):
        pagerank.pagerank(graph_of([(1, 1)]), max_iterations=3)


def test_top_ranked_degree_extremes_and_most_frequent_page_types(spark):
    schema = "id bigint, page_type string, pagerank double, out_degree bigint"
    rows = [
        (1, "b", 2.0, 5),
        (2, "a", 2.0, 5),
        (3, None, 2.0, 1),
        (4, "c", 2.0 + 1e-12, 9),
    ]
    extremes_df = pagerank.top_ranked_degree_extremes(
        create_df(spark, schema, rows), top=3, k=2
    )
    expected = [("most", 1), ("most", 2), ("fewest", 3), ("fewest", 1)]
    assert_rows_equal(extremes_df.select("side", "id"), expected)
    assert_rows_equal(
        pagerank.most_frequent_value(extremes_df),
        [("most", "a", 1), ("fewest", "b", 1)],
    )


@pytest.mark.parametrize(
    ("points", "fit"),
    [
        ([(1, 3.0), (2, 5.0), (4, 9.0)], (3, 2.0, 1.0, 1.0)),
        ([(1, 0.1), (2, 0.1), (7, 0.1)], (3, 0.0, 0.1, None)),
        ([(2, 1.0), (2, 3.0)], (2, None, None, None)),
        ([], (0, None, None, None)),
    ],
)
def test_linear_regression_of_pagerank_on_degree(spark, points, fit):
    points_df = create_df(spark, "out_degree bigint, pagerank double", points)
    assert_rows_equal(pagerank.rank_degree_fit(points_df), [fit])


def test_reach_matches_reference_simulation_for_each_share(graph_of, any_group_size):
    adjacency = build_undirected_adjacency(make_edge_case_links())
    expected = []
    for share_pct in (10, 25, 100):
        reached = {3}
        expected.append((share_pct, 0, 1, 1))
        for step in (1, 2, 3):
            previous_count = len(reached)
            for page in list(reached):
                neighbors_by_digest = {
                    hashlib.md5(
                        f"42:{step}:{page}:{neighbor}".encode()
                    ).hexdigest(): neighbor
                    for neighbor in adjacency[page]
                }
                sample_size = math.ceil(share_pct * len(neighbors_by_digest) / 100)
                reached.update(
                    neighbors_by_digest[digest]
                    for digest in sorted(neighbors_by_digest)[:sample_size]
                )
            expected.append(
                (share_pct, step, len(reached) - previous_count, len(reached))
            )
    assert_rows_equal(
        simulate_reach(graph_of(make_edge_case_links()), (10, 25, 100), steps=3),
        expected,
    )


def test_reach_does_not_grow_from_isolated_source(graph_of):
    reach_df = simulate_reach(graph_of(make_edge_case_links()), steps=1, source=34)
    assert_rows_equal(reach_df, [(25, 0, 1, 1), (25, 1, 0, 1)])


@pytest.mark.parametrize("values", [[1, 2, 3, 3, 11, 21, 41], [7, 7]])
def test_histogram_matches_numpy(frequencies_of, values):
    counts, bin_edges = np.histogram(values, 20)
    expected = list(
        zip(range(20), bin_edges.tolist(), bin_edges[1:].tolist(), counts.tolist())
    )
    assert_rows_equal(degrees.histogram(frequencies_of(values)), expected, ordered=True)


def test_degree_profile_does_not_interpolate_percentiles(frequencies_of):
    values = [1] * 5 + [4] * 4 + [20]
    exponent = 1 + 10 / sum(math.log(2 * value) for value in values)
    expected = {"p50": 1.0, "p90": 4.0, "p99": 20.0, "max": 20.0, "mean": 4.1}
    expected["tail_exponent"] = exponent
    assert_rows_equal(degrees.profile(frequencies_of(values)), list(expected.items()))


def test_insufficient_degree_data_yields_no_statistics(frequencies_of):
    for statistic in (degrees.histogram, degrees.profile, degrees.distribution):
        assert_rows_equal(statistic(frequencies_of([])), [])
    assert_rows_equal(degrees.fit_power_law(frequencies_of(range(1, 50))), [])
    report_df = scale_free_test(frequencies_of(range(50)))
    assert_rows_equal(
        report_df.select("outcome", "is_scale_free"), [("undecided", None)]
    )


def test_tail_fit_recovers_input_distribution_or_raises_when_not_converged(spark):
    weights = {
        degree: degree**-1.5 * math.exp(-degree / 40) for degree in range(3, 900)
    }
    probabilities = {
        degree: weight / sum(weights.values()) for degree, weight in weights.items()
    }
    tail_df = create_df(
        spark,
        "degree bigint, n bigint",
        [(k, round(p * 1e7)) for k, p in probabilities.items()],
    )
    fitted_df = fit_log_probabilities(tail_df, k_min=3, alpha=2.0, largest=100_000)
    for row in fitted_df.filter(
        "name = 'power_law_with_cutoff' AND degree < 200"
    ).collect():
        assert row.chance == pytest.approx(
            math.log(probabilities[row.degree]), abs=0.01
        )
    with pytest.raises(NotConvergedError):
        fit_log_probabilities(
            tail_df, k_min=3, alpha=2.0, largest=100_000, max_rounds=2
        )


def test_power_law_distribution_is_scale_free(frequencies_of):
    quantiles = (np.arange(20_000) + 0.5) / 20_000
    values = np.floor(9.5 * quantiles ** (-1 / 1.5) + 0.5).astype(int).tolist()
    report = scale_free_test(frequencies_of(values), replicates=50).collect()
    assert all(
        row.is_scale_free and row.alpha == pytest.approx(2.5, abs=0.02)
        for row in report
    )


@pytest.mark.parametrize(
    "values",
    [
        np.random.default_rng(1).geometric(0.05, 50_000).tolist(),
        [1] * 2_000,
        [4] * 2_000,
    ],
    ids=["exponential", "pairs", "grid"],
)
def test_non_power_law_distributions_are_not_scale_free(frequencies_of, values):
    report = scale_free_test(
        frequencies_of(values), replicates=50, min_tail=1_000
    ).collect()
    assert report and not any(row.is_scale_free for row in report)


def make_community_graph():
    rng = random.Random(6)
    name_suffixes = {"club": "Rovers", "company": "Works"}
    labels = {page: "club" if page % 2 else "company" for page in range(80)}
    pages = [
        (page, f"P{page} {name_suffixes[label]}" if page % 3 else None, label)
        for page, label in labels.items()
    ]
    links = [(page, (page + 2 * rng.randrange(40)) % 80) for page in [*labels] * 3]
    return pages, links


def get_predicted_page_types(graph):
    return {
        page: prediction
        for page, _, prediction in collect_rows(page_types.predict_page_types(graph))
    }


def test_page_types_are_predicted_from_names_links_or_majority_class(graph_of):
    pages, links = make_community_graph()
    pages += [
        (100, "New Works", None),
        (101, None, None),
        (102, None, None),
        (103, None, "club"),
    ]
    predictions = get_predicted_page_types(
        graph_of([*links, (101, 2), (4, 101)], pages)
    )
    assert [predictions[page] for page in (100, 101, 102)] == [
        "company",
        "company",
        "club",
    ]
    assert all(predictions[page] == label for page, _, label in pages[:80])


def test_page_type_prediction_has_no_label_leakage(graph_of):
    pages, links = make_community_graph()
    pages += [(200 + n, "Zork", None) for n in range(5)]
    links += [(100, 100), *((100, 200 + n) for n in range(5))]
    predictions = {
        get_predicted_page_types(graph_of(links, [*pages, (100, "Zork", label)]))[100]
        for label in ("club", "company", "unique")
    }
    assert len(predictions) == 1


def test_study_job_runs_on_delimited_files(spark, tmp_path, output):
    pages_path = tmp_path / "pages.tsv"
    links_path = tmp_path / "links.tsv"
    pages_path.write_text(
        "id\tpage_name\tpage_type\n1\tHall, Old\tgovernment\n2\tShow\ttvshow\n3\t\t\n"
    )
    links_path.write_text("id_1\tid_2\n1\t2\n1\t9\n")
    store = jobs.study(spark, str(pages_path), str(links_path), output, separator="\t")
    assert_rows_equal(store.read("size"), [(3, 2)])
    assert_rows_equal(store.read("dangling_links"), [(1, 9, False, True)])
    assert_rows_equal(store.read("components"), [(1, 1), (2, 1), (3, 3)])
    assert_rows_equal(store.read("connectivity"), [(2, False)])
    assert_rows_equal(
        store.read("type_connectivity"), [("government", 1, True), ("tvshow", 1, True)]
    )
    assert_rows_equal(store.read("extremes").select("page_name"), [("Hall, Old",)] * 2)
    assert_rows_equal(
        store.read("dominant_types").select("page_type"), [("government",)] * 2
    )
    assert [store.read(name).count() for name in ("ranks", "spread", "histogram")] == [
        3,
        6,
        20,
    ]


def test_string_ids_are_compared_exactly(spark, tmp_path, output):
    pages_path = tmp_path / "pages.csv"
    links_path = tmp_path / "links.csv"
    pages_path.write_text(
        'id,page_name,page_type\n7,,\n07,,\né,,\nÉ,,\n"a,b",,\n', encoding="utf-8"
    )
    links_path.write_text(
        'id_1,id_2\né,É\nÉ,é\n"a,b",7\n7,"a,b"\n7,007\n', encoding="utf-8"
    )
    store = jobs.rank_pages(spark, str(pages_path), str(links_path), output)
    expected = [
        ("7", "7", 2),
        ("a,b", "7", 1),
        ("07", "07", 0),
        ("é", "É", 1),
        ("É", "É", 1),
    ]
    assert_rows_equal(
        store.read("pages").select("id", "component", "out_degree"), expected
    )
    assert_rows_equal(store.read("connectivity"), [(3, False)])


def test_component_sizes_and_edge_audit_counts(graph_of):
    graph = graph_of(
        [(1, 2), (1, 2), (2, 1), (2, 3), (4, 5), (6, 6), (7, 99)], range(1, 8)
    )
    assert_rows_equal(
        components.component_sizes(graph), [(3, 1), (2, 1), (1, 2)], ordered=True
    )
    assert_rows_equal(graph.audit_edges(), [(7, 1, 1, 1, 1, 3)])
