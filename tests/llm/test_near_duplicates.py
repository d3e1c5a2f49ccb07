"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import arrays, clusters, shingles
from shoptrail.llm.lsh_forest import Forest
from shoptrail.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from shoptrail.llm.prefix_filter import PrefixFilter
from shoptrail.llm.shingles import ShingleSets
from shoptrail.sources.tables import create_local_table
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def apply_random_edits(rng, words, num_edits):
    edited_words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        edited_words[position] = f"edit{rng.random()}"
    return " ".join(edited_words)


def generate_overlapping_texts(rng):
    """Generate a loose cluster of near duplicates, plus texts dominated by one shared passage."""
    base_words = generate_words(rng, 100)
    passage = generate_words(rng, 50)
    variants = [
        apply_random_edits(rng, base_words, rng.randint(1, 3)) for _ in range(70)
    ]
    return variants + [
        " ".join(passage + generate_words(rng, rng.randint(4, 16))) for _ in range(70)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_duplicate_groups_match_brute_force(spark):
    rng = random.Random(1)
    chain_words = generate_words(rng, 400)
    long_words = generate_words(rng, 30_000)
    chained_texts = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        *chained_texts,
        *generate_overlapping_texts(rng),
        *["a b c d e f"] * 40,
    ]
    texts += [" ".join(long_words), apply_random_edits(rng, long_words, 300)]
    rng.shuffle(texts)
    corpus = dict(enumerate(texts, start=-5))
    assert_rows_equal(
        find_near_duplicates(make_documents_df(spark, corpus)),
        brute_force.near_duplicates(corpus),
    )


def test_threshold_is_inclusive_and_one_document_per_group_is_kept(spark):
    words = [f"w{n}" for n in range(104)]
    other_words = [f"v{n}" for n in range(104)]
    rows = [
        (2, " ".join(words)),
        (1, " ".join(words[:79])),
        (3, " ".join(other_words)),
        (4, " ".join(other_words[:78])),
        *[(5, "repeated row")] * 3,
        (5, "same id, other text"),
        (None, "Repeated ROW"),
        (None, "no id"),
        (6, None),
        (7, None),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [rows[n] for n in (1, 2, 3, 4, 7, 9, 10, 11)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_lsh_collision_rate_at_threshold_matches_theory():
    texts = [
        " ".join(f"{k}-{n}" for n in range(size))
        for k in range(300)
        for size in (104, 79)
    ]
    paths = Forest().paths(ShingleSets.of(pa.array(texts), 5))
    buckets = arrays.unpack_records(paths, [8, 8])[0].reshape(300, 2, -1)
    collisions = buckets[:, 0] == buckets[:, 1]
    assert (
        collisions.mean() == pytest.approx(0.75**4, abs=0.02)
        and collisions.any(axis=1).all()
    )


def test_oversized_bucket_is_split_and_small_bucket_yields_all_pairs(spark):
    paths = [
        (0, 0),
        *((1, n << 24) for n in range(3)),
        *((2, n // 3 << 24 | n) for n in range(9)),
    ]
    paths_df = create_local_table(
        spark,
        [
            (node, 10, np.array(path).tobytes())
            for node, path in enumerate([*paths, (3, 0)])
        ],
        "node bigint, size bigint, paths binary",
    )
    neighbours_df = Forest(trees=1, leaf_size=3).neighbours(paths_df, 75)
    pairs = set(
        collect_sorted_rows(
            neighbours_df.selectExpr("explode(partners.partner)", "node")
        )
    )
    leaf_pairs = {
        pair
        for start in (1, 4, 7, 10)
        for pair in combinations(range(start, start + 3), 2)
    }
    assert pairs == leaf_pairs | {(6, 7), (9, 10)}
    assert collect_sorted_rows(neighbours_df.where("NOT crowded"), "node") == [
        (2,),
        (3,),
    ]


def test_prefix_filter_finds_all_similar_pairs_across_components(spark):
    texts = generate_overlapping_texts(random.Random(2))
    rows = [(node, node % 9, text) for node, text in enumerate(texts)]
    nodes_df = create_local_table(spark, rows, "node long, component long, text string")
    prefix_filter = PrefixFilter.over(nodes_df, 5, 75)
    candidates_df = prefix_filter.leads.select("node", "partner").union(
        prefix_filter.expand(prefix_filter.leads)
    )
    candidate_pairs = {
        tuple(sorted(pair)) for pair in collect_sorted_rows(candidates_df)
    }
    sets = [set(brute_force.ngrams(text.split(), 5)) for text in texts]
    similar_pairs = {
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (a - b) % 9 and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    }
    assert (
        similar_pairs
        and similar_pairs <= candidate_pairs
        and all((a - b) % 9 for a, b in candidate_pairs)
    )


def test_outliers_are_not_paired_with_every_member_of_large_component(spark):
    rng = random.Random(3)
    base_words = generate_words(rng, 400)

    def make_variant(positions, num_edits):
        edit_positions = set(rng.sample(positions, num_edits))
        return " ".join(
            f"edit{rng.random()}" if n in edit_positions else w
            for n, w in enumerate(base_words)
        )

    members = [(node, 0, make_variant(range(5, 100, 5), 4)) for node in range(40)]
    outliers = [
        (node, node, make_variant(range(105, 395, 5), 10)) for node in range(40, 60)
    ]
    nodes_df = create_local_table(
        spark, members + outliers, "node long, component long, text string"
    )
    prefix_filter = PrefixFilter.over(nodes_df, 5, 75)
    assert (
        prefix_filter.leads.where("NOT has_more").isEmpty()
        and prefix_filter.expand(prefix_filter.leads).isEmpty()
    )


def test_text_in_many_pairs_is_shuffled_once_per_tile(spark, monkeypatch):
    monkeypatch.setattr(shingles, "_BLOCK_BYTES", 10_000)
    texts = generate_overlapping_texts(random.Random(4))
    sets = [set(brute_force.ngrams(text.split(), 5)) for text in texts]
    all_pairs = list(combinations(range(len(texts)), 2))
    pairs_df = create_local_table(spark, all_pairs, "node long, partner long")
    nodes_df = create_local_table(spark, enumerate(texts), "node long, text string")
    similar_pairs = [
        (a, b)
        for a, b in all_pairs
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
    assert_rows_equal(
        shingles.filter_similar_pairs(pairs_df, nodes_df, 5, 75), similar_pairs
    )
    assert similar_pairs and shingles._assign_tiles(pairs_df, 3).count() <= 5 * len(
        texts
    )


def test_connected_components_merge_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(clusters, "LINKS_PER_TASK", 30)
    edges_df = (
        spark.range(0, 100, 1, 4)
        .where("id <> 60")
        .selectExpr("id node", "id + 1 partner")
    )
    components = clusters.Clusters().joined_by(edges_df)
    assert_rows_equal(
        components.members, [(node, 0 if node <= 60 else 61) for node in range(101)]
    )


def test_invalid_settings_raise_value_error():
    for factory in (
        lambda: SimilaritySettings(percent=0),
        lambda: Forest(max_depth=20),
        lambda: Forest(0),
    ):
        with pytest.raises(ValueError):
            factory()
