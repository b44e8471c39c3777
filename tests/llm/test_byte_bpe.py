"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import os
from contextlib import closing
from unittest.mock import patch

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from broadsheet.llm import byte_bpe
from broadsheet.llm.queries import BYTE_RANKS_FILE
from broadsheet.llm.words import encode_by_word
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000'aé1٣漢!",
    "  ",
    "'s",
    "'ll",
    "the",
    "ing",
    "🙂",
]


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "expected",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS_FILE)
    )


@pytest.fixture(scope="module")
def both(ranks):
    with closing(byte_bpe.BpeCodec(ranks)) as codec:
        yield codec, make_reference_encoder(ranks)


@settings(deadline=None, database=None, max_examples=40)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_encoding_matches_tiktoken_on_mixed_whitespace_and_scripts(both, texts):
    codec, reference_encode = both
    batches = encode_by_word(pa.array(texts), codec.encode)
    assert [ids for _, batch in batches for ids in batch.to_pylist()] == list(
        map(reference_encode, texts)
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks, both):
    texts = [
        "<|endoftext|> isn't special",
        "a" * 255,
        "a" * 20_001,
        " " * 3000 + "x",
        " " + "=" * 5000,
        "漢字を読む" * 2000,
        generate_text("unspaced", 3000).translate(dict.fromkeys(b" .\n")),
        generate_text("long", 100_000),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    expected = sort_rows(
        (i, both[1](text or ""), (text or "").encode()) for i, text in rows
    )
    assert (
        collect_sorted_rows(
            byte_bpe.encode(documents(spark, rows), ranks, round_trip=True)
        )
        == expected
    )


def test_merges_lowest_rank_first_and_skips_merging_for_words_in_vocabulary():
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
    with closing(byte_bpe.BpeCodec(ranks)) as codec:
        ids = codec.encode(pa.array(["abc", "aaa", "xyz", "xyzz"])).to_pylist()
    assert ids == [[97, 256], [258, 97], [259], [120, 121, 122, 122]]


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.text("ab", min_size=2, max_size=6), unique=True, max_size=25),
    st.text("ab", min_size=9, max_size=60),
)
def test_windowed_encoding_matches_tiktoken_for_arbitrary_ranks(tokens, word):
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {token.encode(): rank for rank, token in enumerate(tokens, start=256)}
    with patch.multiple(byte_bpe, WINDOW_BYTES=8, WINDOW_STRIDE=5):
        with closing(byte_bpe.BpeCodec(ranks)) as codec:
            assert codec.encode(pa.array([word])).to_pylist() == [
                make_reference_encoder(ranks)(word)
            ]


def test_decode_handles_null_empty_and_invalid_inputs(spark, ranks):
    rows = [(1, None), (2, []), (3, [ranks[b"\xff"]]), (4, [10**6]), (5, [0, None])]
    decoded_df = byte_bpe.decode(
        make_df(spark, rows, "doc_id LONG, ids ARRAY<INT>"), ranks
    )
    assert collect_sorted_rows(decoded_df) == [
        (1, b""),
        (2, b""),
        (3, b"\xff"),
        (4, None),
        (5, None),
    ]
