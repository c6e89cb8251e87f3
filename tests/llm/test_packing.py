import itertools
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tenorline.llm import queries
from tenorline.llm.packing import (
    assemble_sequences,
    best_two_fit,
    chunk_documents,
    pack_chunks,
)
from tenorline.llm.tokens import TOKEN_DTYPE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)


def reference_best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for size in list(remaining):
            if sum(current_bin) + size <= capacity:
                current_bin.append(size)
                remaining.remove(size)
        gap = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in itertools.combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= gap
        ]
        if pairs and len(current_bin) > 1:
            pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            remaining = sorted(
                (Counter([*remaining, current_bin.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            current_bin += pair
        bins.append(current_bin)
    return bins


def pack_into_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    bins = defaultdict(list)
    for bin_id, _, size in sorted(zip(*best_two_fit(lengths, capacity), lengths)):
        bins[bin_id].append(size)
    return list(bins.values())


def checked_sequence_lengths(chunks: list) -> list[int]:
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    return list(sequence_lengths.values())


def test_best_two_fit_uses_fewer_bins_than_greedy_packing():
    assert pack_into_bins([5, 4, 4, 3, 2, 2], 10) == [[5, 3, 2], [4, 4, 2]]


@given(st.lists(st.integers(1, 30), max_size=40))
def test_best_two_fit_matches_reference(lengths):
    assert pack_into_bins(lengths, 30) == reference_best_two_fit(lengths, 30)


def test_edge_case_rows_round_trip_through_chunking_packing_and_assembly(
    spark, tokenizer_path, plain_ids
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "nameless"),
        (20, "the " * 63),
        (21, "the " * 64),
    ]
    rows += [(100 + seed, random_text(seed, seed)) for seed in range(60)]
    chunks_df = chunk_documents(
        with_clashing_columns(documents(spark, rows), "piece"),
        tokenizer_path,
        64,
        end_id=0,
    )
    packed_df = pack_chunks(
        with_clashing_columns(chunks_df, "offset"), 64, pool_pieces=50
    )
    assert max(checked_sequence_lengths(packed_df.collect())) == 64
    actual = Counter(
        (
            chunk.doc_id,
            chunk.piece,
            *np.frombuffer(sequence.token_ids, TOKEN_DTYPE)[chunk.offset :][
                : chunk.length
            ].tolist(),
        )
        for sequence in assemble_sequences(packed_df).collect()
        for chunk in sequence.documents
    )
    assert actual == Counter(
        (doc_id, chunk_index, *token_ids)
        for doc_id, text in rows
        for chunk_index, token_ids in enumerate(
            itertools.batched([*plain_ids(text), 0], 64)
        )
    )


def test_skewed_doc_id_is_spread_across_pools(spark):
    chunks_df = spark.range(6000).selectExpr(
        "IF(id % 2 = 0, 7, id) AS doc_id", "0 AS piece", "10L AS length"
    )
    pool_sizes = Counter(
        chunk.sequence_id >> 32
        for chunk in pack_chunks(chunks_df, 100, pool_pieces=1000).collect()
    )
    assert len(pool_sizes) == 6 and max(pool_sizes.values()) < 2000


def test_handles_null_and_oversized_lengths(spark):
    chunks_df = spark.createDataFrame(
        [(1, 0, 99), (2, 0, None), (3, None, 4)], "doc_id long, piece int, length long"
    )
    assert sorted(pack_chunks(chunks_df, 10).collect()) == [
        (1, 0, 99, 0, 0),
        (2, 0, None, 1, 4),
        (3, None, 4, 1, 0),
    ]


def test_handles_empty_input(spark, tokenizer_path):
    assert (
        pack_chunks(
            chunk_documents(documents(spark, []), tokenizer_path, 64, end_id=0), 64
        ).count()
        == 0
    )


def test_sample_packing_is_near_optimal(spark, sample_dir, plain_ids):
    expected = [
        (
            doc.doc_id,
            chunk_index,
            2048 * chunk_index,
            len(token_ids),
            zlib.crc32(np.array(token_ids, TOKEN_DTYPE).tobytes()),
        )
        for doc in queries.read_table(spark, sample_dir, "documents").collect()
        for chunk_index, token_ids in enumerate(
            itertools.batched([*plain_ids(doc.text), 0], 2048)
        )
    ]
    chunks = queries.packed_documents(spark, sample_dir).collect()
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)
    sequence_lengths = checked_sequence_lengths(chunks)
    assert max(sequence_lengths) <= 2048 and len(sequence_lengths) <= 1.005 * math.ceil(
        sum(sequence_lengths) / 2048
    )
