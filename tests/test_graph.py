"""Tests for routing, connected components and asset clustering against brute-force references."""

import math
import random

from tests.builders import collect_by_key, frame, line, volumetrics_df, scored
from wellspark.operators import graph, network, packages
from wellspark.operators.facilities import build_facilities

EDGES_SCHEMA = "a string, b string"


def reference_bfs(edges, targets):
    routes = {target: (target, 0) for target in targets}
    while frontier := [
        (a, routes[b]) for a, b in edges if b in routes and a not in routes
    ]:
        for node, (target, hops) in sorted(frontier, reverse=True):
            routes[node] = (target, hops + 1)
    return routes


def reference_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def collect_routes(spark, edges, targets):
    targets_df = frame(spark, "target string", zip(targets))
    result = collect_by_key(
        graph.find_nearest_targets(frame(spark, EDGES_SCHEMA, edges), targets_df)
    )
    return {node: (row.target, row.hops) for node, row in result.items()}


def generate_random_edges(seed, num_nodes, num_edges):
    rng = random.Random(seed)
    return [
        (f"n{rng.randrange(num_nodes)}", f"n{rng.randrange(num_nodes)}")
        for _ in range(num_edges)
    ]


def test_routes_match_bfs_on_random_graph_with_branches_cycles_and_duplicate_edges(
    spark,
):
    edges = generate_random_edges(1, 300, 500)
    targets = [f"n{i}" for i in range(25)]
    assert collect_routes(spark, edges + edges[:50], targets) == reference_bfs(
        edges, targets
    )


def test_long_chain_converges_in_logarithmic_iterations(spark, monkeypatch):
    calls = []
    original_extend = graph._extend_paths
    monkeypatch.setattr(
        graph, "_extend_paths", lambda paths: calls.append(1) or original_extend(paths)
    )
    cycle = [("x", "y"), ("y", "z"), ("z", "x")]
    edges = [(f"n{i + 1}", f"n{i}") for i in range(1000)] + cycle

    assert collect_routes(spark, edges, ["n0"]) == {
        f"n{hops}": ("n0", hops) for hops in range(1001)
    }
    assert len(calls) <= 12


def test_routes_match_bfs_on_deep_branching_graph(spark):
    edges = [
        (f"{a}{layer + 1}", f"{b}{layer}")
        for layer in range(30)
        for a in "ab"
        for b in "ab"
    ]
    assert collect_routes(spark, edges, ["a0", "b0"]) == reference_bfs(
        edges, ["a0", "b0"]
    )


def test_nearest_plant_follows_only_gas_dispositions_and_breaks_ties_by_lowest_id(
    spark,
):
    volumetrics = volumetrics_df(
        spark,
        line("P1", "DISP", FromToID="P2", ReportingFacilityType="GP"),
        line("P2", ReportingFacilityType="GP"),
        line("fork", "DISP", FromToID="P2"),
        line("fork", "DISP", None, FromToID="P1"),
        line("far", "DISP", FromToID="fork"),
        line("oil", "DISP", product="OIL", FromToID="P1"),
        line("receiver", "REC", FromToID="P1"),
        line("lost", "DISP", FromToID="ABGP0000001"),
        line(None, "DISP", FromToID="P1"),
    )
    routes = collect_by_key(
        network.find_nearest_gas_plants(volumetrics, build_facilities(volumetrics))
    )
    assert {name: tuple(row)[1:] for name, row in routes.items()} == {
        "P1": ("P1", 0),
        "P2": ("P2", 0),
        "fork": ("P1", 1),
        "far": ("P1", 2),
        "oil": (None, None),
        "receiver": (None, None),
        "lost": (None, None),
    }


def test_reconcile_transfers_compares_sent_and_received_volumes(spark):
    volumetrics = volumetrics_df(
        spark,
        line("A", "DISP", 0.1, FromToID="B"),
        line("A", "DISP", 0.15, FromToID="B"),
        line("B", "REC", 0.3, product="RAWGAS", FromToID="A"),
        line("A", "DISP", 5.0, FromToID="C"),
        line("C", "REC", math.nan, FromToID="A"),
        line("A", "DISP", None, FromToID="D"),
        line("A", "REC", 2.0, FromToID="D"),
        line("A", "DISP", 9.0),
    )
    result = collect_by_key(
        network.reconcile_transfers(volumetrics), "sender_id", "receiver_id"
    )
    assert {key: tuple(row)[-3:] for key, row in result.items()} == {
        ("A", "B"): (0.3, 0.3, "matched"),
        ("A", "C"): (5.0, 0.0, "mismatched"),
        ("A", "D"): (0.0, None, "sent_only"),
        ("D", "A"): (None, 2.0, "received_only"),
    }


def test_components_of_sparse_graph_with_star_and_isolated_node(spark):
    star = [("hub", f"spoke{i}") for i in range(100)]
    edges = generate_random_edges(2, 400, 260) + star + [("alone", "alone")]
    result = collect_by_key(
        graph.connected_components(frame(spark, EDGES_SCHEMA, edges))
    )
    assert {
        node: row.component for node, row in result.items()
    } == reference_components(edges)


def test_components_of_chain_with_duplicate_edges_without_broadcast_joins(
    spark, as_if_large
):
    chain = [(f"n{i}", f"n{i + 1}") for i in range(12)]
    edges = chain + chain[:3] + [(b, a) for a, b in chain[5:]] + [("x", "y")]
    result = collect_by_key(
        graph.connected_components(frame(spark, EDGES_SCHEMA, edges))
    )
    assert {
        node: row.component for node, row in result.items()
    } == reference_components(edges)


def test_empty_graph_has_no_components(spark):
    assert graph.connected_components(frame(spark, EDGES_SCHEMA, [])).collect() == []


def haversine_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, (well["latitude"], well["longitude"])) for well in (a, b)
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


def brute_force_clusters(wells):
    neighbours = {
        a["well_id"]: [
            b["well_id"]
            for b in wells
            if a["operator_baid"] == b["operator_baid"] is not None
            and haversine_km(a, b) <= 10
        ]
        for a in wells
    }
    core_ids = {
        well for well, neighbour_ids in neighbours.items() if len(neighbour_ids) >= 8
    }
    labels = reference_components(
        [(a, b) for a in core_ids for b in neighbours[a] if b in core_ids]
    )
    assignments = {}
    for well, neighbour_ids in neighbours.items():
        package = min(
            (labels[other] for other in neighbour_ids if other in core_ids),
            default=None,
        )
        assignments[well] = (
            "core" if well in core_ids else "border" if package else "noise",
            package,
        )
    return assignments


def test_asset_packages_match_brute_force_dbscan(spark):
    rng = random.Random(3)
    locations = [(rng.uniform(53, 54), rng.uniform(-115, -113.4)) for _ in range(350)]
    well_locations = rng.choices(locations, k=700) + [locations[0]] * 300
    wells = [
        {
            "well_id": f"W{rng.random()}",
            "operator_baid": rng.choice(["A", "A", "A", "B", "B", "", None]),
            "latitude": latitude,
            "longitude": longitude,
            "recent_boe_per_day": 0.1,
        }
        for latitude, longitude in well_locations
    ]
    expected = brute_force_clusters(wells)

    result = collect_by_key(packages.cluster_asset_packages(scored(spark, *wells)))

    assert {role for role, _ in expected.values()} == {"core", "border", "noise"}
    assert {
        well: (row.role, row.package_id) for well, row in result.items()
    } == expected
    package_ids = [package for _, package in expected.values()]
    for row in result.values():
        size = package_ids.count(row.package_id)
        assert tuple(row)[-3:] == (
            (size, size / 10, 60.0) if row.package_id else (None,) * 3
        )


def test_wells_below_min_cluster_size_are_labelled_noise(spark):
    result = packages.cluster_asset_packages(
        scored(spark, *[{"operator_baid": "A"}] * 7)
    )
    assert [row.role for row in result.collect()] == ["noise"] * 7
