from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tenorline.llm import queries
from tenorline.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_and_verify,
    encode_pieces,
)
from tenorline.llm.suffix_array import (
    find_occurrences,
    build_pattern_matrix,
    text_to_symbols,
)
from tenorline.llm.tokens import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)

# Serialized model type and vocabulary size fields for BPE, unigram and character models.
BPE, UNIGRAM, CHARACTER = (
    bytes([0x18, model_type, 0x20, 0x80, 0xFA, 0x01]) for model_type in (2, 1, 4)
)


@pytest.fixture(scope="module")
def model_path() -> str:
    return resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def model(model_path) -> bytes:
    return Path(model_path).read_bytes()


def texts_strategy(reference: SentencePieceProcessor) -> st.SearchStrategy:
    piece = st.integers(259, reference.vocab_size() - 1).map(
        lambda piece_id: reference.id_to_piece(piece_id).replace("▁", " ")
    )
    repeated_char = st.tuples(st.sampled_from(" -=a.\n"), st.integers(1, 40)).map(
        lambda pair: pair[0] * pair[1]
    )
    return st.lists(
        st.lists(piece | repeated_char | st.text(max_size=3), max_size=12).map("".join),
        max_size=12,
    )


@given(
    st.text("ab\0🙂", max_size=60),
    st.lists(st.text("ab\0🙂", min_size=1, max_size=7), min_size=1, max_size=12),
)
def test_suffix_array_finds_all_occurrences(text, patterns):
    actual = zip(
        *find_occurrences(text_to_symbols(text), build_pattern_matrix(patterns))
    )
    expected = [
        (offset, i)
        for offset in range(len(text))
        for i, pattern in enumerate(patterns)
        if text.startswith(pattern, offset)
    ]
    assert sorted(actual) == expected


def test_bpe_ids_match_sentencepiece(model):
    encoder = PieceEncoder(model)
    reference = SentencePieceProcessor(model_proto=model)

    @settings(max_examples=200, deadline=None)
    @given(texts_strategy(reference))
    def check(texts):
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
            reference.encode(text) for text in texts
        ]

    check()


def test_unigram_path_scores_match_sentencepiece(model):
    unigram_model = model.replace(BPE, UNIGRAM)
    encoder = PieceEncoder(unigram_model)
    reference = SentencePieceProcessor(model_proto=unigram_model)
    texts = [random_text(seed, 8) for seed in range(200)]
    actual = encoder.encode(pa.array(texts)).to_pylist()
    expected = reference.encode(texts)
    assert [sum(map(reference.get_score, ids)) for ids in actual] == [
        sum(map(reference.get_score, ids)) for ids in expected
    ]
    assert reference.decode(actual) == texts
    assert actual != SentencePieceProcessor(model_proto=model).encode(texts)


def test_rejects_unsupported_model_type(model):
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceEncoder(model.replace(BPE, CHARACTER))


def test_decoding_arbitrary_ids_matches_sentencepiece(model):
    decoder = PieceDecoder(model)
    reference = SentencePieceProcessor(model_proto=model)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(
                st.integers(0, 300) | st.integers(0, 31_999) | st.just(35), max_size=8
            ),
            max_size=4,
        )
    )
    def check(id_lists):
        actual = decoder.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
        assert actual == [reference.decode(ids) if ids else "" for ids in id_lists]

    check()
    assert decoder.decode(pa.array([[None], [-1], [10**6], None])).to_pylist() == [
        *[reference.decode([0])] * 3,
        None,
    ]


def test_edge_case_rows_round_trip(spark, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        random_text(1, 100_000),
        random_text(2, 60_000).replace(" ", ""),
    ]
    docs = with_clashing_columns(
        documents(spark, [(None, text) for text in texts]), "ids"
    )
    rows = decode_pieces(encode_pieces(docs, model_path), model_path).collect()
    assert [row.ids for row in rows] == [
        None if text is None else reference.encode(text) for text in texts
    ]
    assert [row.decoded for row in rows] == [
        text and text.replace("▁", " ") for text in texts
    ]
    verified = encode_and_verify(docs, model_path).select("ids", "round_trip").collect()
    assert verified == [(row.ids, row.decoded == row.text) for row in rows]
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), model_path), model_path
        ).collect()
        == []
    )


def test_round_trip_query_on_sample_data(spark, sample_dir, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    expected = [
        (doc.doc_id, ids, len(ids), True)
        for doc in docs
        for ids in [reference.encode(doc.text)]
    ]
    assert sorted(
        queries.sentence_piece_round_trip(spark, sample_dir).collect()
    ) == sorted(expected)
