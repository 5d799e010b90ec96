"""Tests for near-duplicate clustering and LSH forest candidate generation."""

import numpy as np
import pytest

from lakekit.llm import queries, sql
from lakekit.llm.components import connected_components
from lakekit.llm.families import SimilarityVerifier
from lakekit.llm.lsh_forest import LSHForest
from lakekit.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from lakekit.llm.staging import stored
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_passage,
    generate_words,
)
from tests.support import assert_matches_sql, assert_rows_equal, create_df


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, data_dir), sql.NEAR_DUPLICATES, data_dir
    )


def test_edge_cases_chains_and_borderline_pairs_match_brute_force(spark):
    # An 84-word prefix shares 80 of the full text's 100 shingles; an 83-word prefix shares 79.
    borderline = [
        generate_passage(pair, size)
        for pair in range(120)
        for size in (104, 84 - pair % 2)
    ]
    sliding_windows = [
        " ".join(generate_words("drift", 900)[start : start + 150])
        for start in range(0, 700, 12)
    ]
    short_texts = ["One two", "one  TWO", "one two three", "one"]
    rows = [
        *make_edge_case_rows(),
        *enumerate(borderline + sliding_windows + short_texts),
    ]
    clusters_df = cluster_near_duplicates(documents(spark, rows))
    assert_rows_equal(clusters_df, brute_force.find_duplicate_clusters(rows, 5))


def test_sparse_candidate_group_keeps_all_matches_across_blocks(spark, many_partitions):
    original = generate_words("family", 150)
    variants = [replace_random_words(original, i, 5 + i % 6) for i in range(300)]
    rows = list(enumerate([*variants, " ".join(original), *variants[:1] * 100]))
    expected = brute_force.find_duplicate_clusters(rows, 2)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 200
    assert_rows_equal(
        cluster_near_duplicates(documents(spark, rows), 2, block_shingles=15_000),
        expected,
    )


def test_templated_pages_cluster_with_near_duplicates_and_shorter_pages(spark):
    template = generate_words("template", 200)
    pages = [
        replace_random_words(template[: 200 - i % 30], i, i % 9) for i in range(260)
    ]
    near_duplicates = [f"{page} once more" for page in pages[8::9]]
    rows = list(enumerate(pages + near_duplicates))
    expected = brute_force.find_duplicate_clusters(rows, 5)
    assert 60 < sum(is_kept for *_, is_kept in expected) < 200
    assert_rows_equal(
        cluster_near_duplicates(documents(spark, rows), block_shingles=8_000), expected
    )


def test_finds_duplicate_pair_among_many_documents_sharing_boilerplate(spark):
    def make_page(name, n_unique):
        return " ".join(
            [*(f"s{n}" for n in range(80)), *(f"{name}o{n}" for n in range(n_unique))]
        )

    # Jaccard similarity is 80/160 between any two distractors and 80/100 between the last two pages.
    n_distractors = 30_000
    rows = [(doc_id, make_page(doc_id, 40)) for doc_id in range(n_distractors)]
    rows += [
        (n_distractors, make_page("left", 10)),
        (n_distractors + 1, make_page("right", 10)),
    ]
    clusters_df = cluster_near_duplicates(documents(spark, rows), shingle_words=1)
    assert_rows_equal(
        clusters_df.filter("NOT kept"), [(n_distractors + 1, 90, n_distractors, False)]
    )


@pytest.mark.parametrize("crowd, family", [(30, 2), (600, 602)])
def test_similar_sets_stay_connected_when_dissimilar_sets_sort_between_them(
    spark, many_partitions, crowd, family
):
    def make_signature(fifth_value, suffix):
        return [
            int.from_bytes(bytes([1, 1, 1, 1, fifth_value, *suffix]))
        ] * LSHForest().trees

    # All labels share a four-value prefix. The similar pair shares three more values, but sorts first and last.
    rows = [(-1, make_signature(0, [0, 0, 0])), (-2, make_signature(255, [0, 0, 0]))]
    rows += [(n, make_signature(1 + n % 250, [1 + n % 250] * 3)) for n in range(crowd)]
    signatures_df = create_df(spark, "node bigint, signature array<bigint>", rows)
    roots = dict(
        connected_components(
            LSHForest().candidate_links(signatures_df, stored), stored
        ).collect()
    )
    assert roots[-1] == roots[-2] and len(roots) == family


def test_candidate_is_pruned_iff_it_has_too_many_unique_shingles(spark):
    def make_member(group_id, node, n_shared, n_unique):
        words = [f"{group_id}s{n}" for n in range(n_shared)] + [
            f"{node}o{n}" for n in range(n_unique)
        ]
        return group_id, node, len(words), " ".join(words)

    # Sharing 80 of 100 words with the bare template just meets the threshold. Two pages may have 10 unique words each.
    with_template = [
        make_member(1, 1, 80, 0),
        make_member(1, 2, 80, 20),
        make_member(1, 3, 80, 21),
    ]
    without_template = [
        make_member(2, 4, 80, 10),
        make_member(2, 5, 80, 10),
        make_member(2, 6, 80, 11),
    ]
    schema = "family bigint, node bigint, n_shingles bigint, text string"
    members_df = create_df(
        spark, schema, [*with_template, *without_template, make_member(3, 7, 0, 50)]
    )
    candidates_df = SimilarityVerifier(1, 0.8, 1000, stored).linkable(members_df)
    assert_rows_equal(candidates_df.select("node"), [(1,), (2,), (4,), (5,)])


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    text = generate_passage("text", 60)
    other_text = generate_passage("other", 60)
    unique_rows = [(3, text), (None, other_text), (5, ""), (6, "")]
    rows = [(None, text), (3, text), (4, f"{text} more"), *unique_rows]
    expected_df = documents(spark, unique_rows)
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert deduplicated_df.dtypes == expected_df.dtypes
    assert_rows_equal(deduplicated_df, expected_df)


def test_empty_input_returns_no_rows_and_zero_threshold_raises(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        cluster_near_duplicates(documents(spark, []), threshold=0)


def test_lsh_leaves_are_deeper_for_dense_label_prefixes():
    sparse = [0x0101010101000000, 0x0101010102000000, 0x0101010103000000]
    dense = [
        0x0202020200000000 + (branch << 24) + leaf
        for branch in (1, 2)
        for leaf in range(3)
    ]
    labels = np.array([*sparse, *dense, dense[-1]])
    trees = np.array([0] * 9 + [1])
    pairs = set(
        zip(*(indices.tolist() for indices in LSHForest().neighbours(trees, labels)))
    )
    leaf_pairs = {
        (start + a, start + b)
        for start in (0, 3, 6)
        for a, b in ((0, 1), (0, 2), (1, 2))
    }
    assert pairs == leaf_pairs | {(5, 6)}


def test_signature_agreement_approximates_jaccard_similarity():
    shingle_hashes = np.random.default_rng(3).integers(-(2**63), 2**63, (200, 100))
    a, b = (
        LSHForest()
        .signatures(list(sets))
        .flatten()
        .to_numpy()
        .view(np.uint8)
        .reshape(200, -1)
        for sets in (shingle_hashes[:, :90], shingle_hashes[:, 10:])
    )
    agreement = (a == b).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01) and agreement.std() < 0.035
