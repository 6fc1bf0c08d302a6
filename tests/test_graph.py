"""Check graph algorithms against brute-force reference implementations."""

import json
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from forgepulse.graph import similarity
from forgepulse.graph.activity import ActivityGraph
from forgepulse.graph.communities import repository_communities
from forgepulse.graph.components import collaboration_components
from forgepulse.graph.distance import watchlist_distance
from forgepulse.graph.forks import fork_lineage
from forgepulse.graph.influence import influence
from forgepulse.graph.similarity import related_repositories, similar_repositories
from forgepulse.operators.watchlist import build_watch_list
from tests.support import assert_same_rows, event, create_df

# Edges that would connect separate components if they were not filtered out.
IGNORED_EDGES = [
    (repo, actor) for repo in ("r0", "alone") for actor in (None, "", "ci[bot]")
]
IGNORED_EDGES += [("", "u0"), ("", "hermit")]


def chain(length):
    return [
        (f"chain{n + offset:03d}", f"link{n}")
        for n in range(length)
        for offset in (0, 1)
    ]


def generate_skewed_graph(seed=4):
    """Generate edges with three hubs, many low-degree accounts and repo/account name collisions."""
    rng = random.Random(seed)
    edges = [
        (f"r{n}", f"hub{hub}")
        for n in range(60)
        for hub in range(3)
        if rng.random() < 0.7
    ]
    edges += [
        (f"r{int(rng.triangular(0, 70, 0))}", f"u{rng.randrange(70)}")
        for _ in range(220)
    ]
    return [*edges, ("alone", "hermit"), ("hermit", "r0")]


def create_events_df(spark, edges):
    return create_df(
        spark, [event(repo, actor) for repo, actor in edges + IGNORED_EDGES]
    )


def group_contributors_by_repo(edges):
    contributors = defaultdict(set)
    for repo, actor in edges:
        contributors[repo].add(actor)
    return contributors


def compute_hop_distances(source, contributors):
    hops, queue = {source: 0}, [source]
    for repo in queue:
        for other_repo in contributors:
            if other_repo not in hops and contributors[other_repo] & contributors[repo]:
                hops[other_repo] = hops[repo] + 1
                queue.append(other_repo)
    return hops


def test_connected_components(spark):
    edges = generate_skewed_graph() + chain(150)
    contributors = group_contributors_by_repo(edges)
    expected = {}
    for root in sorted(contributors):
        if root not in expected:
            members = compute_hop_distances(root, contributors)
            accounts = set().union(*(contributors[member] for member in members))
            expected |= {
                repo: (repo, root, len(members), len(accounts)) for repo in members
            }
    assert_same_rows(
        collaboration_components(create_events_df(spark, edges)).collect(),
        expected.values(),
    )


@pytest.mark.parametrize("plain_steps", [0, 1, 30])
def test_watchlist_distance_is_exact_regardless_of_when_shortcutting_starts(
    spark, plain_steps
):
    edges = generate_skewed_graph() + chain(12)
    contributors = group_contributors_by_repo(edges)
    watched_repos = ["r9", "r33", "chain008", "chain000", "r9"]
    distances = {
        source: compute_hop_distances(source, contributors) for source in watched_repos
    }
    expected = []
    for repo in contributors:
        candidates = [
            (hops[repo], source) for source, hops in distances.items() if repo in hops
        ]
        expected.append((repo, *min(candidates, default=(None, None))))
    watch_list = build_watch_list(spark, [*watched_repos, "u1", ""])
    result_df = watchlist_distance(
        create_events_df(spark, edges), watch_list, plain_steps
    )
    assert_same_rows(result_df.collect(), expected)


def test_long_chain_does_not_require_one_iteration_per_hop(spark):
    watch_list = build_watch_list(spark, ["chain900", "chain000"])
    result_df = watchlist_distance(
        create_events_df(spark, chain(900)), watch_list, plain_steps=2
    )
    expected = [
        (f"chain{n:03d}", *min((n, "chain000"), (900 - n, "chain900")))
        for n in range(901)
    ]
    assert_same_rows(result_df.collect(), expected)


def test_influence_matches_pagerank_with_sharded_high_degree_nodes(spark):
    weights = Counter(
        (("repository", repo), ("contributor", actor))
        for repo, actor in generate_skewed_graph()
    )
    weights |= {(dst, src): weight for (src, dst), weight in weights.items()}
    weighted_degrees = Counter()
    for (node, _), weight in weights.items():
        weighted_degrees[node] += weight
    scores = dict.fromkeys(weighted_degrees, 1 / len(weighted_degrees))
    for _ in range(20):
        prev_scores, scores = scores, dict.fromkeys(
            weighted_degrees, 0.15 / len(weighted_degrees)
        )
        for (node, neighbour), weight in weights.items():
            scores[neighbour] += (
                0.85 * prev_scores[node] * weight / weighted_degrees[node]
            )
    result = influence(
        create_events_df(spark, generate_skewed_graph()), arcs_per_shard=7
    ).collect()
    assert_same_rows(
        result,
        [(*node, weighted_degrees[node], scores[node]) for node in weighted_degrees],
    )
    assert sum(row.score for row in result) == pytest.approx(1)


@pytest.fixture
def few_teams_and_small_tiles(monkeypatch, hub_degree):
    """Lower the limits when ``hub_degree`` is 4, so most repositories exceed ``TEAM_HUBS`` hubs."""
    if hub_degree == 4:
        monkeypatch.setattr(similarity, "TEAM_HUBS", 2)
        monkeypatch.setattr(similarity, "_TILE_CIRCLES", 2)


@pytest.mark.usefixtures("few_teams_and_small_tiles")
@pytest.mark.parametrize(
    ("hub_degree", "min_shared"), [(1, 2), (4, 2), (20, 2), (20, 1), (999, 2)]
)
def test_related_repositories_are_exact_for_any_hub_threshold(
    spark, hub_degree, min_shared
):
    contributors = group_contributors_by_repo(generate_skewed_graph())
    expected = []
    for repo, accounts in contributors.items():
        neighbours = sorted(
            (
                -len(accounts & other_accounts) / len(accounts | other_accounts),
                -len(accounts & other_accounts),
                other_repo,
            )
            for other_repo, other_accounts in contributors.items()
            if other_repo != repo and len(accounts & other_accounts) >= min_shared
        )
        for rank, (neg_jaccard, neg_shared, other_repo) in enumerate(
            neighbours[:3], start=1
        ):
            expected.append((repo, other_repo, rank, -neg_shared, -neg_jaccard))
    result_df = related_repositories(
        create_events_df(spark, generate_skewed_graph()), 3, min_shared, hub_degree
    )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.usefixtures("few_teams_and_small_tiles")
@pytest.mark.parametrize(
    ("hub_degree", "min_size"), [(1, 5), (4, 5), (20, 5), (20, 2), (999, 5)]
)
def test_similar_repositories_are_exact_for_any_hub_threshold(
    spark, hub_degree, min_size
):
    contributors = group_contributors_by_repo(generate_skewed_graph())
    expected = [
        (
            a,
            b,
            len(accounts_a),
            len(accounts_b),
            len(accounts_a & accounts_b) / len(accounts_a | accounts_b),
        )
        for (a, accounts_a), (b, accounts_b) in combinations(
            sorted(contributors.items()), 2
        )
        if min(len(accounts_a), len(accounts_b)) >= min_size
        and 5 * len(accounts_a & accounts_b) >= len(accounts_a | accounts_b)
    ]
    result_df = similar_repositories(
        create_events_df(spark, generate_skewed_graph()), 0.2, min_size, hub_degree
    )
    assert_same_rows(result_df.collect(), expected)


def test_global_hubs_do_not_cause_join_explosion(spark):
    """All 1.6 billion pairs share two hubs, and no two repositories have the same set of hubs."""
    edges = [
        (f"{row:03d}/{column:03d}", hub)
        for row in range(200)
        for column in range(200)
        for hub in ("first", "second", f"row {row}", f"column {column}")
    ]
    related_df = related_repositories(create_events_df(spark, edges))
    assert related_df.groupBy("shared_contributors").count().collect() == [(3, 400_000)]
    neighbours = (
        related_df.filter("repo_name = '003/150'").orderBy("neighbour_rank").collect()
    )
    assert [row.related_repo for row in neighbours] == [
        *(f"00{row}/150" for row in range(3)),
        *(f"003/00{column}" for column in range(7)),
    ]


def test_random_hub_sets_produce_bounded_rows_per_repository(spark):
    rng = random.Random(8)
    hubs_by_repo = [rng.sample(range(60), 6) for _ in range(2000)]
    hubs_by_repo[1] = hubs_by_repo[0]
    edges = [
        (f"r{n:04d}", f"hub{hub}")
        for n, hubs in enumerate(hubs_by_repo)
        for hub in hubs
    ]
    edges += [(f"r{n:04d}", f"u{n}/{i}") for n in range(2000) for i in range(6)]
    events_df = create_events_df(spark, edges)
    overlaps = similarity._ContributorOverlaps(
        ActivityGraph.of(events_df), 2, 2, similarity.HUB_DEGREE
    )
    assert (
        overlaps.circle_candidates().isEmpty() and overlaps.members.count() < 64 * 2000
    )

    hub_sets = list(map(set, hubs_by_repo))
    expected = [
        (a, b)
        for a, b in combinations(range(2000), 2)
        if len(hub_sets[a] & hub_sets[b]) >= 4
    ]
    result = similar_repositories(events_df).collect()
    assert (
        sorted((int(row.repo_a[1:]), int(row.repo_b[1:])) for row in result) == expected
    )


def test_fork_lineage_follows_long_chains_and_marks_cycles(spark):
    def make_fork_event(parent, name, at="2024-04-01T00:00"):
        payload = json.dumps({"forkee": {"full_name": name}})
        return event(parent, at=at, kind="ForkEvent", payload=payload)

    chain_edges = [(f"f{n}", f"f{n + 1}") for n in range(37)]
    cycle_edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "tail"), ("tail", "tip")]
    ignored_events = [
        make_fork_event("late", "f1", "2024-04-02T00:00"),
        make_fork_event("x", "x"),
        make_fork_event("", "y"),
        make_fork_event("z", None),
    ]
    events_df = create_df(
        spark,
        [make_fork_event(*edge) for edge in chain_edges + cycle_edges] + ignored_events,
    )
    expected = [
        (name, parent, "f0", depth)
        for depth, (parent, name) in enumerate(chain_edges, start=1)
    ]
    expected += [(name, parent, None, None) for parent, name in cycle_edges]
    assert_same_rows(fork_lineage(events_df).collect(), expected)


def test_detects_planted_communities_within_one_component(spark):
    rng = random.Random(5)

    def sample_repo(preferred_group):
        return f"group{preferred_group if rng.random() < 0.9 else rng.randrange(6)}/{rng.randrange(10)}"

    edges = [
        (sample_repo(group), f"{group}-{n}")
        for group in range(6)
        for n in range(30)
        for _ in range(5)
    ]
    edges += [(repo, "everywhere") for repo in group_contributors_by_repo(edges)]
    contributors = group_contributors_by_repo(edges)
    result = repository_communities(create_events_df(spark, edges)).collect()
    assert sorted(row.repo_name for row in result) == sorted(contributors)
    for row in result:
        expected_repos = [
            repo for repo in contributors if repo[:6] == row.repo_name[:6]
        ]
        assert row.community == min(
            expected_repos, key=lambda repo: (-len(contributors[repo]), repo)
        )
        assert row.community_repos == len(expected_repos)
        assert row.community_contributors == len(
            set().union(*map(contributors.get, expected_repos))
        )
        accounts = contributors[row.repo_name]
        internal_count = sum(
            f"group{account[0]}" == row.repo_name[:6] for account in accounts
        )
        # The global hub adds one internal contributor to whichever community it is assigned to.
        assert round(row.inside_share * len(accounts)) in (
            internal_count,
            internal_count + 1,
        )
