"""Graph, nearest-port and rerouting results, checked against single-machine reference algorithms."""

import heapq
import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest

from quayside.operators import graph
from quayside.operators.centrality import pagerank
from quayside.operators.graph import connected_components, shortest_distances
from quayside.operators.nearest import find_nearest_sites
from quayside.plans import road_network
from quayside.plans.ports import nearest_safe_port
from quayside.plans.trade import trade_centrality
from quayside.sources.tables import create_small_df
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    collect_dicts,
    write_tables,
)

EDGES_SCHEMA = "a bigint, b bigint, length double"
OPTIONS_SCHEMA = (
    "client bigint, provider bigint, cost bigint, demand bigint, capacity bigint"
)
POINTS_SCHEMA = "id bigint, latitude double, longitude double"


def dijkstra(edges, sources):
    neighbours = defaultdict(list)
    for a, b, length in edges:
        neighbours[a].append((b, length))
        neighbours[b].append((a, length))
    settled = {}
    queue = sorted((0.0, source) for source in sources)
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = distance
            for neighbour, length in neighbours[node]:
                heapq.heappush(queue, (distance + length, neighbour))
    return settled


def reference_components(edges):
    unvisited = {node for a, b, _ in edges for node in (a, b)}
    while unvisited:
        component = frozenset(dijkstra(edges, [min(unvisited)]))
        unvisited -= component
        yield component


def power_iteration(links, iterations=20):
    nodes = {node for source, target, _ in links for node in (source, target)}
    out_weight = Counter()
    for source, _, weight in links:
        out_weight[source] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        inflow = dict.fromkeys(
            nodes, sum(scores[n] / len(nodes) for n in nodes - set(out_weight))
        )
        for source, target, weight in links:
            inflow[target] += scores[source] * weight / out_weight[source]
        scores = {node: 0.15 / len(nodes) + 0.85 * inflow[node] for node in nodes}
    return scores


def haversine_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    half_chord = math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term)
    return round(2 * 6371 * math.asin(min(half_chord, 1)), 3)


def brute_force_nearest(origin, sites, max_km=300):
    candidates = [(haversine_km(origin, coords), site_id) for site_id, *coords in sites]
    return min((pair for pair in candidates if pair[0] <= max_km), default=(None, None))


def road_edges(data_dir):
    return {
        leg["row_no"]: (
            ("port", leg["start_port"]),
            ("city", leg["destination_city"]),
            leg["distance_km"],
        )
        for leg in run_reference_sql(data_dir, "road_legs")
    }


def make_mixed_topology_graph(chain_length):
    """Return edges and source nodes for a chain, a star, a random mesh and a self-loop.

    Node ids are random, so they carry no information about position in the graph.
    """
    rng = random.Random(2)
    ids = [rng.randrange(-(2**63), 2**63) for _ in range(chain_length + 300)]
    chain = ids[300:]
    star = ids[:150]
    mesh = ids[150:299]
    pairs = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        (ids[299], ids[299]),
    ]
    pairs += [rng.sample(mesh, 2) for _ in range(250)]
    edges = [(a, b, rng.choice([0.0, 0.1, 2.5, 40.0])) for a, b in pairs]
    return edges, [chain[0], star[5], *mesh[:9]]


def test_components_across_many_blocks(spark, tiny_blocks):
    edges, _ = make_mixed_topology_graph(chain_length=700)
    actual = defaultdict(set)
    for node, component in connected_components(
        create_small_df(spark, edges, EDGES_SCHEMA)
    ).collect():
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == set(reference_components(edges))


def search(spark, edges, sources):
    sources_df = create_small_df(
        spark, [(node, 0.0) for node in sources], "node bigint, distance double"
    )
    return dict(
        shortest_distances(
            create_small_df(spark, edges, EDGES_SCHEMA), sources_df
        ).collect()
    )


def test_shortest_distances_across_many_blocks(spark, tiny_blocks, monkeypatch):
    monkeypatch.setattr(graph, "_ITERATIONS_PER_SWEEP", 4)
    edges, sources = make_mixed_topology_graph(chain_length=70)
    assert search(spark, edges, sources) == pytest.approx(dijkstra(edges, sources))


def test_single_block_components_converge_in_one_iteration_regardless_of_ids(
    spark, tiny_blocks, monkeypatch
):
    ids = random.Random(3).sample(range(10**6), 20 * 40)
    paths = [ids[start : start + 40] for start in range(0, len(ids), 40)]
    edges = [(a, b, 1.0) for path in paths for a, b in pairwise(path)]
    sources = [path[0] for path in paths]
    relax = graph._relax
    active = []
    monkeypatch.setattr(
        graph, "_relax", lambda *args: active.append(args[-1]) or relax(*args)
    )
    assert search(spark, edges, sources) == dijkstra(edges, sources)
    assert len(active) == 1 and len(active[0]) >= 8


def test_road_networks(spark, data_dir):
    edges = road_edges(data_dir)
    expected = []
    for nodes in reference_components(edges.values()):
        counts = Counter(kind for kind, _ in nodes)
        first_leg = min(
            row_no for row_no, (port, _, _) in edges.items() if port in nodes
        )
        summary = {
            "network_id": first_leg,
            "n_ports": counts["port"],
            "n_cities": counts["city"],
        }
        expected += [{"kind": kind, "name": name, **summary} for kind, name in nodes]
    assert_same_rows(road_network.road_network_groups(spark, data_dir), expected)


def test_road_distances(spark, data_dir):
    edges = road_edges(data_dir).values()
    ports = run_reference_sql(data_dir, "clean_ports")
    targets = {
        ("port", p["port_name"]) for p in ports if p["risk_category"] == "Faible"
    }
    shortest = dijkstra(edges, targets & {port for port, _, _ in edges})
    direct = defaultdict(list)
    for port, city, km in edges:
        if port in targets:
            direct[city].append(km)
    expected = [
        {
            "destination_city": city[1],
            "shortest_km": shortest.get(city),
            "direct_km": min(direct[city], default=None),
        }
        for city in {city for _, city, _ in edges}
    ]
    assert_same_rows(
        road_network.road_distance_to_low_risk_port(spark, data_dir), expected
    )


def test_road_reports_handle_long_path_graph(spark, tmp_path):
    legs = [
        {
            "start_port": f"P{(i + 1) // 2}",
            "destination_city": f"P{i // 2}",
            "distance_km": 1.0,
        }
        for i in range(5000)
    ]
    random.Random(1).shuffle(legs)
    port = {"port_name": "P0", "max_depth": "10", "congestion_index": 0.1}
    input_dir = write_tables(tmp_path, road_routes=legs, ports=[port])
    groups = (
        road_network.road_network_groups(spark, input_dir)
        .drop("kind", "name")
        .distinct()
    )
    assert collect_dicts(groups) == [
        {"network_id": 1, "n_ports": 2501, "n_cities": 2500}
    ]
    distances = road_network.road_distance_to_low_risk_port(spark, input_dir).drop(
        "direct_km"
    )
    assert dict(distances.collect()) == {f"P{i}": 2 * i + 1 for i in range(2500)}


def test_trade_centrality(spark, data_dir):
    flows = run_reference_sql(data_dir, "valued_flows")
    flows = [row for row in flows if (row["year"], row["flow"]) == (2023, "Export")]
    scores = power_iteration(
        [(r["reporter"], r["partner"], r["trade_value_usd"]) for r in flows]
    )
    assert dict(trade_centrality(spark, data_dir).collect()) == pytest.approx(
        scores, rel=1e-12
    )


@pytest.mark.parametrize(
    "links",
    [
        [(1, 2, 1), (2, 3, 1), (3, 1, 1), (3, 3, 5)],
        [(1, 2, 3), (1, 3, 1), (4, 2, 1), (3, 5, 2)],
    ],
    ids=["no-sinks", "sinks-and-sources"],
)
def test_pagerank_of_small_graphs(spark, links):
    links_df = create_small_df(
        spark, links, "source bigint, target bigint, weight double"
    )
    actual = dict(pagerank(links_df, iterations=3).collect())
    assert actual == pytest.approx(power_iteration(links, 3), rel=1e-12)


def test_nearest_safe_ports(spark, data_dir):
    ports = {
        p["row_no"]: p
        for p in run_reference_sql(data_dir, "clean_ports")
        if None not in (p["latitude"], p["longitude"])
        and abs(p["latitude"]) <= 90
        and abs(p["longitude"]) <= 180
        and p["risk_score"] is not None
    }
    safe_ports = [
        (n, p["latitude"], p["longitude"])
        for n, p in ports.items()
        if p["risk_score"] <= 0.5
    ]
    expected = []
    for row_no, port in ports.items():
        if port["risk_category"] == "Critique":
            km, site_id = brute_force_nearest(
                (port["latitude"], port["longitude"]), safe_ports
            )
            name = ports.get(site_id, {}).get("port_name")
            nearest = {
                "safe_row_no": site_id,
                "safe_port_name": name,
                "distance_km": km,
            }
            expected.append(
                {"row_no": row_no, "port_name": port["port_name"], **nearest}
            )
    assert_same_rows(nearest_safe_port(spark, data_dir), expected)


def test_nearest_sites_in_dense_clusters(spark):
    rng = random.Random(4)

    def generate_points(n, std_devs):
        centres = [(0, 180), (89.9, 0), (35, -6), (0, 0)]
        for point_id in rng.sample(range(10 * n), n):
            (lat, lon), std_dev = rng.choice(centres), rng.choice(std_devs)
            yield point_id, min(lat + rng.gauss(0, std_dev), 90), lon + rng.gauss(
                0, std_dev
            )

    sites = list(generate_points(1200, [0, 1e-6, 1e-3, 0.3]))
    origins = list(generate_points(200, [0, 1e-3, 1, 4]))
    dfs = (create_small_df(spark, points, POINTS_SCHEMA) for points in (origins, sites))
    actual = {
        r.id: (r.distance_km, r.site_id)
        for r in find_nearest_sites(*dfs, 300, 16).collect()
    }
    expected = {
        origin: brute_force_nearest(coords, sites) for origin, *coords in origins
    }
    assert actual == {
        origin: best for origin, best in expected.items() if best[1] is not None
    }


def random_options(rng, n_clients, n_providers, first_id=0):
    capacity = [rng.choice([0, 4, 9, 30]) for _ in range(n_providers)]
    return [
        (
            first_id + client,
            first_id + provider,
            rng.randint(0, 9),
            demand,
            capacity[provider],
        )
        for client, demand in enumerate(rng.choices(range(9), k=n_clients))
        for provider in rng.sample(
            range(n_providers), rng.randint(1, min(3, n_providers))
        )
    ]


def reference_min_cost_flow(options):
    """Return the maximum flow and its minimum cost, using unit augmentations with Bellman-Ford."""
    residual, costs = Counter(), {}
    for client, provider, cost, demand, capacity in options:
        path = ["in", ("client", client), ("provider", provider), "out"]
        for (a, b), limit, edge_cost in zip(
            pairwise(path), (demand, demand, capacity), (0, cost, 0)
        ):
            residual[a, b], costs[a, b], costs[b, a] = limit, edge_cost, -edge_cost
    total_flow = total_cost = 0
    while True:
        best, is_changed = {"in": (0, None)}, True
        while is_changed:
            is_changed = False
            for (a, b), edge_cost in costs.items():
                if (
                    residual[a, b]
                    and a in best
                    and best[a][0] + edge_cost < best.get(b, [math.inf])[0]
                ):
                    best[b], is_changed = (best[a][0] + edge_cost, a), True
        if "out" not in best:
            return total_flow, total_cost
        total_flow = total_flow + 1
        total_cost = total_cost + best["out"][0]
        node = "out"
        while (predecessor := best[node][1]) is not None:
            residual.update({(predecessor, node): -1, (node, predecessor): 1})
            node = predecessor


def validate_and_score_plan(options, plan):
    """Return the plan's total flow and cost, asserting that it is feasible and maximal.

    Maximal means that no option pairs unmet client demand with spare provider capacity.
    """
    costs = {option[:2]: option[2] for option in options}
    outflow = Counter()
    inflow = Counter()
    for client, provider, amount in plan:
        assert amount >= 0
        outflow[client] += amount
        inflow[provider] += amount
    for client, provider, _, demand, capacity in options:
        assert min(demand - outflow[client], capacity - inflow[provider]) == 0
    return outflow.total(), sum(
        costs[client, provider] * amount for client, provider, amount in plan
    )
