"""Tests for BagMinHash and near-duplicate clustering against an all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from citeloom.llm import near_duplicates, queries
from citeloom.llm.kernels import bag_minhash
from citeloom.llm.kernels.bag_minhash import WeightedBags
from citeloom.llm.near_duplicates import SimilarityRule, find_near_duplicates
from tests.llm.corpora import make_documents_df, prose, read_rows
from tests.support import brute_force
from tests.support.comparing import collect_sorted_rows


def count_shingles(text):
    words = (text or "").lower().encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def weighted_jaccard(left, right):
    return (left & right).total() / (left | right).total()


def expected_clusters(texts):
    bags = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id in bags:
        for shingle in bags[doc_id]:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    sizes = {doc_id: bag.total() for doc_id, bag in bags.items()}
    candidates = ((a, b) for a, b in pairs if 0.7 < sizes[a] / sizes[b] < 1.4)
    edges = [(a, b) for a, b in candidates if weighted_jaccard(bags[a], bags[b]) >= 0.8]
    return sorted(brute_force.components(bags, edges).items())


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([1, 2, 3, 100], [3, 2, 7, 61]),
        ([5], [6]),
        ([9, 0], [0, 9]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(left, right):
    weights = np.tile([left, right], (200, 1))
    bag_ids, positions = np.nonzero(weights)
    elements = (bag_ids // 2 * len(left) + positions).astype(np.uint64)
    bags = WeightedBags(
        elements, weights[bag_ids, positions], np.searchsorted(bag_ids, np.arange(401))
    )
    signatures = bag_minhash.compute_signatures(bags, 125)
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert match_rates.mean() == pytest.approx(expected, abs=0.01)
    assert match_rates.var() == pytest.approx(expected * (1 - expected) / 125, rel=0.35)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array(
        ["one word", None, "la " * 50, *(prose(seed, 900) for seed in range(400))]
    )
    batch_signatures = bag_minhash.compute_signatures(WeightedBags.of(texts, 5), 125)
    for row in range(4):
        single_signature = bag_minhash.compute_signatures(
            WeightedBags.of(texts[row : row + 1], 5), 125
        )
        assert (single_signature == batch_signatures[row]).all()


@given(*[st.lists(st.sampled_from("aAab"), min_size=1, max_size=14).map(" ".join)] * 2)
def test_paired_and_cross_group_jaccard_match_reference(left, right):
    expected = weighted_jaccard(count_shingles(left), count_shingles(right))
    texts = pa.array([left, right])
    assert (
        bag_minhash.paired_jaccard(
            WeightedBags.of(texts[:1], 5), WeightedBags.of(texts[1:], 5)
        )
        == expected
    )
    assert (
        bag_minhash.cross_group_jaccard(WeightedBags.of(texts, 5), np.arange(2))[0, 1]
        == expected
    )


def test_clusters_match_brute_force(spark, corpus):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_rows(corpus)
        if row["doc_id"] is not None
    }
    expected = [
        (doc_id, cluster_id, doc_id != cluster_id)
        for doc_id, cluster_id in expected_clusters(texts)
    ]
    assert (
        collect_sorted_rows(queries.near_duplicate_classes(spark, corpus)) == expected
    )


def test_hot_buckets_keep_all_edges_and_boilerplate_avoids_multi_tile_comparison(
    spark, monkeypatch
):
    def apply_random_edits(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"edit{rng.random()}"
        return " ".join(words)

    def spy_tile_links(unresolved_df, *args):
        node_counts.update(row.host for row in unresolved_df.collect())
        return original_tile_links(unresolved_df, *args)

    rng = random.Random(0)
    node_counts = Counter()
    original_tile_links = near_duplicates._tile_links
    variants = [prose(0, 100)]
    for _ in range(150):
        variants.append(
            apply_random_edits(rng.choice(variants[:30]), rng.randint(1, 3))
        )
    rng.shuffle(variants)
    texts = [
        *variants,
        *(f"{prose(1, 70)} {prose(seed, 30)}" for seed in range(2, 200)),
    ]

    monkeypatch.setattr(near_duplicates, "_tile_links", spy_tile_links)
    clusters_df = find_near_duplicates(
        make_documents_df(spark, texts), SimilarityRule(block_shingles=2000)
    )
    expected = expected_clusters(dict(enumerate(texts)))
    assert collect_sorted_rows(clusters_df, "doc_id", "class_id") == expected
    assert 10 < len({cluster_id for _, cluster_id in expected[: len(variants)]}) < 100
    multi_tile_hosts = [
        host for host, n_nodes in node_counts.items() if n_nodes * 96 > 2000
    ]
    assert multi_tile_hosts and max(multi_tile_hosts) < len(variants)


def test_hot_doc_id_keeps_its_edges_without_skewing_tiles(spark, monkeypatch):
    def record_tile_sizes(df, *key_columns):
        tile_sizes.extend(
            collect_sorted_rows(df.groupBy(*key_columns).count(), "count")
        )
        return df

    tile_sizes = []
    monkeypatch.setattr(near_duplicates, "by_key", record_tile_sizes)
    hot_id_texts = [prose(1, 200)] * 200 + [prose(seed, 30) for seed in range(100, 300)]
    near_duplicate = f"{prose(1, 199)} changed"
    below_threshold = f"{prose(1, 170)} {prose(2, 30)}"
    texts = [*hot_id_texts, near_duplicate, below_threshold, prose(150, 31)]
    docs_df = make_documents_df(spark, texts).selectExpr(
        "greatest(doc_id - 399, 0) AS doc_id", "text"
    )
    clusters = collect_sorted_rows(
        find_near_duplicates(docs_df), "doc_id", "class_id", "n_rows"
    )
    assert clusters == [(0, 0, 400), (1, 0, 1), (2, 2, 1), (3, 0, 1)]
    assert max(tile_sizes) <= (3,)
