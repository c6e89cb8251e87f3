import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tenorline.llm import near_duplicates
from tenorline.llm.buckets import with_tiles
from tenorline.llm.near_duplicates import (
    MinHashSpec,
    drop_near_duplicates,
    find_isolated_clusters,
    cluster_near_duplicates,
)
from tenorline.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    smallest_reachable,
    with_clashing_columns,
)

SMALL_VOCAB_TEXTS = st.lists(st.sampled_from("abc"), max_size=30).map(" ".join)


def shingle_counts(text: str, width: int = 5) -> Counter:
    words = text.lower().split()
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def reference_similarity(x: Counter, y: Counter) -> float:
    weights = Counter((x[shingle], y[shingle]) for shingle in x | y)
    shared = [(a, b, n) for (a, b), n in weights.items() if a and b]
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in weights.items())
        for a, b, n in shared
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


@given(SMALL_VOCAB_TEXTS, SMALL_VOCAB_TEXTS)
def test_probability_jaccard_matches_reference(left, right):
    actual = probability_jaccard(
        weighted_shingles(left, 2), weighted_shingles(right, 2)
    )
    assert actual == pytest.approx(
        reference_similarity(shingle_counts(left, 2), shingle_counts(right, 2))
    )


@pytest.mark.parametrize(
    "texts",
    [
        ("a " * 20 + "b c", "a b " + "c " * 20),
        ("a b", "b c"),
        (random_text(1, 3000), random_text(2, 3000)),
        ("a", "b"),
    ],
)
def test_signatures_estimate_probability_jaccard(texts):
    shingles = [weighted_shingles(text, 1) for text in texts]
    left, right = compute_signatures(shingles, 8000)
    assert np.mean(left == right) == pytest.approx(
        probability_jaccard(*shingles), abs=0.02
    )


def test_signatures_are_independent_of_batching():
    shingles = [
        weighted_shingles(random_text(size, size), 5) for size in (0, 3, 40, 5000)
    ]
    assert np.array_equal(
        compute_signatures(shingles, 125),
        np.vstack(
            [compute_signatures([doc_shingles], 125) for doc_shingles in shingles]
        ),
    )


def test_clusters_match_all_pairs_comparison(spark, as_on_a_cluster):
    chain = list(
        itertools.accumulate(
            range(12),
            lambda text, seed: apply_random_edits(text, 3, seed),
            initial=random_text(1, 200),
        )
    )
    borderline_texts = [
        apply_random_edits(random_text(2, 150), 1 + seed % 3, seed)
        for seed in range(70)
    ]
    templated_texts = [
        f"{random_text(3, 70)} {random_text(100 + seed, 25)}" for seed in range(40)
    ]
    texts = [
        *chain,
        *borderline_texts,
        *templated_texts,
        *[random_text(4, 50)] * 150,
        *(random_text(s, 30) for s in range(5, 25)),
    ]
    random.Random(0).shuffle(texts)
    counts = [shingle_counts(text) for text in texts]
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if counts[a].keys() & counts[b]
        and reference_similarity(counts[a], counts[b]) >= 0.8
    ]
    expected = smallest_reachable(list(range(len(texts))), edges)
    clusters_df = cluster_near_duplicates(
        documents(spark, list(enumerate(texts))), MinHashSpec(block_rows=8)
    )
    assert sorted(clusters_df.collect()) == [
        (doc_id, root, doc_id == root) for doc_id, root in expected.items()
    ]


def test_cluster_is_isolated_only_if_every_text_has_enough_exclusive_shingles(spark):
    clusters = {
        "over a fifth of its own": ["a b c own1"],
        "exactly a fifth": ["a b c d own2"],
        "over a fifth by weight": ["a b c d own3 own3"],
        "own words in both texts": ["a b own4", "c d own4"],
        "own words in one text": ["a own5 own6", "a b c d"],
        "shared with one class": ["a b rare"],
        "that other class": ["c d rare"],
    }
    rows = [
        (root, text) for root, texts in enumerate(clusters.values()) for text in texts
    ]
    isolated_df = find_isolated_clusters(
        spark.createDataFrame(rows, "root long, text string"),
        MinHashSpec(shingle_words=1),
    )
    assert sorted(row.root for row in isolated_df.collect()) == [0, 2, 3]


def test_shared_passage_does_not_inflate_tiles_or_hide_duplicates(spark, monkeypatch):
    max_blocks = []

    def spy_with_tiles(*args):
        tiles_df = with_tiles(*args)
        max_blocks.append(tiles_df.groupBy().max("high_block").first()[0] or 0)
        return tiles_df

    monkeypatch.setattr(near_duplicates, "with_tiles", spy_with_tiles)
    passage = random_text(0, 100)
    texts = [f"{passage} {random_text(seed, 40)}" for seed in range(1, 601)]
    texts += [f"{texts[0]} more", passage, f"{passage} {random_text(700, 20)}"]
    clusters_df = cluster_near_duplicates(
        documents(spark, list(enumerate(texts))), MinHashSpec(block_rows=8)
    )
    assert sorted(clusters_df.filter("NOT kept").collect()) == [
        (600, 0, False),
        (602, 601, False),
    ]
    assert max(max_blocks) <= 1


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 150_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, apply_random_edits(long_text, 100, 1)),
        (22, long_text[:200_000]),
        (23, " ONE\n"),
    ]
    rows += [
        (3, "one"),
        (3, "another text under a used id"),
        (None, "one"),
        (None, "nameless"),
        (None, "nameless"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "class_id", "fingerprint")
    expected_roots = [0, 0, 0, 3, 4, 5, 6, 7, 8, 20, 20, 22, 3, 3, 3, 3, None, None]
    actual = cluster_near_duplicates(docs_df).select("doc_id", "class_id").collect()
    assert Counter(map(tuple, actual)) == Counter(
        (row[0], root) for row, root in zip(rows, expected_roots, strict=True)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [0, 3, 3, 4, 5, 6, 7, 8, 20, 22, None]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
