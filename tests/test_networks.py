"""Test network jobs against brute-force reference graph algorithms."""

import random
import re
from collections import Counter, defaultdict

import pytest

from riskloom.networks import rings
from riskloom.networks.communities import fraud_communities
from riskloom.networks.proximity import risk_propagation, shell_distance
from riskloom.plans.statements import load_statement
from tests.builders import make_payments, read_rows, write_tables
from tests.comparison import assert_same_rows, records, run_sql, values


@pytest.fixture(scope="module")
def chain(tmp_path_factory):
    """Path graph of flagged payments with a shell at each end. Customers and merchants share shuffled key values."""
    keys = random.Random(0).sample(range(100), 8)
    edges = [
        (customer, merchant)
        for customer, next_key in zip(keys, keys[1:])
        for merchant in (customer, next_key)
    ]
    return write_tables(
        tmp_path_factory.mktemp("chain"),
        fact_transactions=[
            {"customer_key": c, "merchant_key": m, "is_flagged": 1} for c, m in edges
        ],
        dim_merchant=[
            {"merchant_key": key, "is_shell_merchant": 1} for key in (keys[0], keys[-1])
        ],
    )


@pytest.fixture(scope="module")
def couples(tmp_path_factory):
    """Many disjoint customer-merchant pairs with one shell merchant. Keys are random so they do not compress."""
    keys = random.Random(0).sample(range(2**62), 30_000)
    return write_tables(
        tmp_path_factory.mktemp("couples"),
        fact_transactions=[
            {"customer_key": key, "merchant_key": key, "is_flagged": 1} for key in keys
        ],
        dim_merchant=[{"merchant_key": keys[0], "is_shell_merchant": 1}],
    )


def count_broadcast_stages(tasks: list[dict]) -> int:
    """Count stages whose tasks return more than just metrics to the driver, as they do for a broadcast."""
    return len({task["Stage"] for task in tasks if task["Result Size"] > 50_000})


@pytest.fixture(params=["sample", "awkward", "empty"])
def source(request):
    if request.param == "awkward":
        request.getfixturevalue("without_broadcast")
    return request.getfixturevalue(request.param)


def shell_keys(folder) -> set[int]:
    return {
        row["merchant_key"]
        for row in read_rows(folder, "dim_merchant")
        if row["is_shell_merchant"] == 1
    } - {None}


def read_edge_rows(folder) -> list[dict]:
    rows = read_rows(folder, "fact_transactions")
    return [
        row for row in rows if None not in (row["customer_key"], row["merchant_key"])
    ]


def build_adjacency(edges) -> dict[tuple, Counter]:
    adjacency = defaultdict(Counter)
    for src, dst in edges:
        adjacency[src][dst] += 1
        adjacency[dst][src] += 1
    return adjacency


def build_payment_graph(rows: list[dict]) -> dict[tuple, Counter]:
    return build_adjacency(
        (("customer", row["customer_key"]), ("merchant", row["merchant_key"]))
        for row in rows
    )


def bfs_distances(adjacency: dict, start: tuple) -> dict[tuple, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node].keys() - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def reference_components(adjacency: dict):
    unvisited = set(adjacency)
    while unvisited:
        component = set(bfs_distances(adjacency, unvisited.pop()))
        unvisited -= component
        yield component


def test_rings_match_connected_components_of_shell_payments(spark, source):
    shells = shell_keys(source)
    edges = [row for row in read_edge_rows(source) if row["merchant_key"] in shells]
    expected = []
    for ring in reference_components(build_payment_graph(edges)):
        merchants = {key for node_type, key in ring if node_type == "merchant"}
        totals = {
            "ring_id": min(merchants),
            "ring_customers": len(ring) - len(merchants),
            "ring_merchants": len(merchants),
            "ring_volume": sum(
                row["amount_usd"] or 0
                for row in edges
                if row["merchant_key"] in merchants
            ),
        }
        expected += [
            {"member_type": node_type, "member_key": key, **totals}
            for node_type, key in ring
        ]
    assert_same_rows(rings.fraud_rings(spark, source), expected)


def test_identity_clusters_match_connected_components_of_shared_contacts(spark, source):
    customers = [
        row
        for row in read_rows(source, "dim_customer")
        if row["customer_key"] is not None
    ]
    contact_edges = [
        (("customer", row["customer_key"]), contact)
        for row in customers
        for contact in (
            ("email", (row["email"] or "").strip(" ").lower()),
            ("phone", re.sub("[^0-9]", "", row["phone"] or "")),
        )
        if contact[1]
    ]
    unverified = {
        row["customer_key"]
        for row in customers
        if row["kyc_status"] in ("Expired", "Pending")
    }
    expected = []
    for component in reference_components(build_adjacency(contact_edges)):
        keys = {key for node_type, key in component if node_type == "customer"}
        totals = {
            "cluster_id": min(keys),
            "cluster_size": len(keys),
            "unverified_customers": len(keys & unverified),
        }
        expected += [{"customer_key": key, **totals} for key in keys if len(keys) > 1]
    assert_same_rows(rings.identity_clusters(spark, source), expected)


def test_contact_matching_lowercases_only_ascii_and_separates_email_from_phone(
    spark, make_source
):
    # These contact details are made up for the test.
    emails = [
        "É@x.test",
        "é@x.test",
        "123",
        None,
        " A@x.test ",
        "a@X.TEST",
        "\ta@x.test",
    ]
    customers = [
        {"customer_key": key, "email": email} for key, email in enumerate(emails)
    ]
    customers[3]["phone"] = "1-2-3"
    clusters_df = rings.identity_clusters(spark, make_source(dim_customer=customers))
    assert sorted(values(clusters_df, "customer_key", "cluster_id")) == [(4, 4), (5, 4)]


def reference_risk_propagation(folder, rounds: int) -> dict[tuple, float]:
    adjacency = build_payment_graph(read_edge_rows(folder))
    shells = {("merchant", key) for key in shell_keys(folder)} & adjacency.keys()
    weighted_degree = {node: edges.total() for node, edges in adjacency.items()}
    risk = seed = {
        node: 1 / len(shells) if node in shells else 0.0 for node in adjacency
    }
    for _ in range(rounds):
        incoming_risk = {
            node: sum(
                risk[neighbour] * weight / weighted_degree[neighbour]
                for neighbour, weight in edges.items()
            )
            for node, edges in adjacency.items()
        }
        risk = {
            node: 0.15 * seed[node] + 0.85 * incoming_risk[node] for node in adjacency
        }
    return risk


def risk_by_member(result_df) -> dict[tuple, float]:
    rows = values(result_df, "member_type", "member_key", "risk")
    assert len({row[:2] for row in rows}) == len(rows)
    return {(member_type, key): risk for member_type, key, risk in rows}


def test_risk_propagation_matches_reference_after_twenty_rounds(spark, source):
    assert risk_by_member(risk_propagation(spark, source)) == pytest.approx(
        reference_risk_propagation(source, 20), rel=1e-9, abs=0
    )


@pytest.mark.parametrize("rounds", [1, 3])
def test_risk_propagates_one_hop_per_round(spark, chain, rounds):
    actual = risk_by_member(risk_propagation(spark, chain, rounds=rounds))
    assert actual == pytest.approx(
        reference_risk_propagation(chain, rounds), rel=1e-9, abs=0
    )
    assert 0.0 in actual.values()


def test_risk_propagation_round_does_not_shuffle_unreachable_nodes(
    spark, couples, tasks_of
):
    def count_shuffle_records(rounds: int) -> int:
        tasks = tasks_of(lambda: risk_propagation(spark, couples, rounds=rounds))
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
        )

    assert count_shuffle_records(2) - count_shuffle_records(1) < 100


def reference_shell_distances(folder) -> list[dict]:
    adjacency = build_payment_graph(
        [row for row in read_edge_rows(folder) if row["is_flagged"] == 1]
    )
    paths = defaultdict(list)
    for shell in shell_keys(folder):
        for (node_type, key), hops in bfs_distances(
            adjacency, ("merchant", shell)
        ).items():
            if node_type == "customer":
                paths[key].append((hops, shell))
    nearest = {key: min(candidates) for key, candidates in paths.items()}
    return [
        {"customer_key": key, "hops": hops, "nearest_shell_key": shell}
        for key, (hops, shell) in nearest.items()
    ]


def test_shell_distance_matches_bfs_from_every_shell(spark, source):
    assert_same_rows(shell_distance(spark, source), reference_shell_distances(source))


def test_shell_distance_traverses_long_path_and_breaks_midpoint_tie(spark, chain):
    expected = reference_shell_distances(chain)
    assert sorted(values(expected, "hops")) == [1, 1, 3, 3, 5, 5, 7]
    assert_same_rows(shell_distance(spark, chain), expected)


def test_shell_distance_does_not_broadcast_edges(spark, couples, tasks_of):
    actual = []
    assert (
        count_broadcast_stages(
            tasks_of(lambda: actual.extend(records(shell_distance(spark, couples))))
        )
        == 0
    )
    assert_same_rows(actual, reference_shell_distances(couples))


def test_shell_distance_does_not_reshuffle_edges_for_additional_hops(
    spark, make_source, tasks_of
):
    unreachable_edges = [(key, key) for key in range(100, 5_100)]

    def count_shuffle_records(num_customers: int) -> int:
        edges = unreachable_edges + [
            (key, merchant)
            for key in range(num_customers)
            for merchant in (key, key + 1)
        ]
        source = make_source(
            fact_transactions=[
                {"customer_key": c, "merchant_key": m, "is_flagged": 1}
                for c, m in edges
            ],
            dim_merchant=[{"merchant_key": 0, "is_shell_merchant": 1}],
        )
        tasks = tasks_of(lambda: shell_distance(spark, source))
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
        )

    assert (
        count_shuffle_records(2) - count_shuffle_records(1)
        < len(unreachable_edges) / 100
    )


def test_overlap_is_unchanged_when_customers_are_split_into_tiles(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(rings, "TILE_SIZE", 2)
    expected = run_sql(load_statement("shell_merchant_overlap"), awkward)
    assert_same_rows(rings.shell_merchant_overlap(spark, awkward), expected)


def test_communities_recover_planted_groups_sharing_a_hub_merchant(spark, make_source):
    groups = [range(10, 15), range(20, 25), range(30, 35)]
    rows = make_payments(
        customer_key=10, merchant_key=20, is_flagged=0
    ) + make_payments(merchant_key=10, is_flagged=1)
    for group in groups:
        for customer in group:
            rows += make_payments(customer_key=customer, merchant_key=1, is_flagged=1)
            for merchant in group[:3]:
                rows += make_payments(
                    2,
                    customer_key=customer,
                    merchant_key=merchant,
                    is_flagged=1,
                    amount_usd="5",
                )
    members = records(fraud_communities(spark, make_source(fact_transactions=rows)))

    keys_by_community = defaultdict(list)
    for member in members:
        if member["member_key"] != 1:
            keys_by_community[member["community_id"]].append(member["member_key"])
    assert sorted(map(sorted, keys_by_community.values())) == [
        sorted([*group, *group[:3]]) for group in groups
    ]
    assert set(values(members, "community_customers", "community_volume")) == {(5, 150)}


def assert_locally_optimal(
    flagged: list[dict], labels: dict[tuple[str, int], int]
) -> None:
    edges = [
        (("customer", row["customer_key"]), ("merchant", row["merchant_key"]))
        for row in flagged
    ]
    out_degree, in_degree = (
        Counter(labels[node] for node in side) for side in zip(*edges, strict=True)
    )
    for pairs, dst_degree in (
        (edges, in_degree),
        ([edge[::-1] for edge in edges], out_degree),
    ):
        degree = Counter(src for src, _ in pairs)
        weights = Counter((src, labels[dst]) for src, dst in pairs)
        for (node, target), count in weights.items():
            current = labels[node]
            assert (count - weights[node, current]) * len(edges) <= degree[node] * (
                dst_degree[target] - dst_degree[current]
            )
    community_edges = Counter(tuple(sorted(map(labels.get, edge))) for edge in edges)
    for (origin, target), count in community_edges.items():
        assert (
            origin == target
            or count * len(edges)
            <= out_degree[origin] * in_degree[target]
            + out_degree[target] * in_degree[origin]
        )


def test_communities_recover_planted_groups_requiring_many_merges(spark, make_source):
    """Each group is 16 heavily weighted pairs joined by light edges. No single-node move improves modularity."""
    rows = make_payments(20_000, customer_key=-1, merchant_key=-1, is_flagged=1)
    for group in (0, 100, 200):
        for pair in range(group, group + 16):
            rows += make_payments(6, customer_key=pair, merchant_key=pair, is_flagged=1)
            rows += make_payments(
                customer_key=pair,
                merchant_key=group + (pair - group + 1) % 16,
                is_flagged=1,
            )
    members_df = fraud_communities(spark, make_source(fact_transactions=rows))
    actual = defaultdict(set)
    for community_id, key in values(members_df, "community_id", "member_key"):
        actual[community_id].add(key)
    assert sorted(actual.values(), key=min) == [
        {-1},
        *(set(range(group, group + 16)) for group in (0, 100, 200)),
    ]


def test_sample_communities_have_high_modularity_and_correct_metrics(spark, sample):
    flagged = [row for row in read_edge_rows(sample) if row["is_flagged"] == 1]
    members = records(fraud_communities(spark, sample))
    labels = {
        (row["member_type"], row["member_key"]): row["community_id"] for row in members
    }
    assert (
        len(members) == len(labels)
        and labels.keys() == build_payment_graph(flagged).keys()
    )

    edges = [
        (
            labels["customer", row["customer_key"]],
            labels["merchant", row["merchant_key"]],
        )
        for row in flagged
    ]
    internal_counts = Counter(payer for payer, payee in edges if payer == payee)
    out_degree, in_degree = (Counter(side) for side in zip(*edges, strict=True))
    assert (
        sum(
            internal_counts[c] - out_degree[c] * in_degree[c] / len(edges)
            for c in out_degree
        )
        / len(edges)
        > 0.5
    )
    assert_locally_optimal(flagged, labels)
    for label, count, cohesion in values(
        members, "community_id", "community_payments", "cohesion_pct"
    ):
        assert count == internal_counts[label]
        assert float(cohesion) == pytest.approx(
            100 * count / (out_degree[label] + in_degree[label] - count), abs=0.0051
        )


def test_communities_are_empty_without_flagged_payments(spark, empty):
    assert fraud_communities(spark, empty).isEmpty()


def test_community_detection_does_not_collect_or_broadcast_members(
    spark, couples, tasks_of
):
    """The check also covers the stages before the first iteration and after the last."""
    assert (
        count_broadcast_stages(tasks_of(lambda: fraud_communities(spark, couples))) == 0
    )


def test_communities_are_unchanged_when_hub_nodes_are_split(
    spark, make_source, request
):
    edges = [(key, key // 3 + 1) for key in range(1, 60)] + [
        (key, 0) for key in range(40)
    ]
    edges += [(0, key) for key in range(30)]
    source = make_source(
        fact_transactions=[
            {"customer_key": c, "merchant_key": m, "is_flagged": 1} for c, m in edges
        ]
    )
    expected = records(fraud_communities(spark, source))
    request.getfixturevalue("without_broadcast")
    assert_same_rows(fraud_communities(spark, source), expected)
