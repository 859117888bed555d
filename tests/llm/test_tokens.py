"""Test byte-pair encoding and the token store against the tokenizers library."""

import json
import random
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hourcast.llm import bpe, queries, token_store, tokenizing
from hourcast.llm.plane_format import PlaneLayout, PlaneReader, PlaneWriter
from hourcast.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from hourcast.llm.tokenizing import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    random_text,
    read_sample_rows,
)
from tests.outcomes import listed

LONG_TEXTS = [
    random_text(1, 50_000),
    "a" * 100_001,
    random_text(2, 3000).replace(" ", ""),
    " " * 5000 + "x",
]
SNIPPETS = ["  ", "'s", "the", "<|endoftext|>", *" \n'.,%é\u0301\u00a0\u2003"]

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)


@cache
def library(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoders(name):
    return bpe.Codec(library(name).to_str()), tokenizing.library_encoder(
        library(name).to_str()
    )


def expected_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def expected_text(name, ids):
    return library(name).decode(ids, skip_special_tokens=False)


@parametrize_tokenizers
def test_round_trip_matches_library(spark, sample_dir, name):
    rows = read_sample_rows(sample_dir)[:300] + list(
        enumerate(EDGE_CASE_TEXTS + LONG_TEXTS, -99)
    )
    rows += [(None, "no id")] * 2
    encoded = [(doc_id, expected_ids(name, text)) for doc_id, text in rows]
    actual = bpe.round_trip(
        make_documents_df(spark, rows), tokenizer_path(name)
    ).collect()
    assert actual == [
        (doc_id, ids, expected_text(name, ids)) for doc_id, ids in encoded
    ]


@parametrize_tokenizers
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(SNIPPETS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_splitting_and_caching_preserve_token_ids(name, texts):
    for encoder in encoders(name):
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            expected_ids(name, t) for t in texts
        ]


def test_encoding_with_shuffled_merges_matches_library():
    config = json.loads(library(BYTE_TOKENIZER).to_str())
    random.Random(1).shuffle(config["model"]["merges"])
    texts = [
        random_text(1, 2000),
        *(chars * n for chars in ("a", "-", "in", "0") for n in range(20)),
    ]
    expected = Tokenizer.from_str(json.dumps(config)).encode_batch(texts)
    actual = bpe.Codec(json.dumps(config)).encode(pa.array(texts))
    assert actual.to_pylist() == [encoding.ids for encoding in expected]


def test_cache_eviction_does_not_change_results():
    def encode_as_bytes(pieces):
        return pa.array(
            [list(piece.encode()) for piece in pieces], pa.list_(pa.int32())
        )

    small_cache = tokenizing.PieceCache(encode_as_bytes, cut=True, capacity_bytes=2000)
    for seed in (1, 2, 1, 3, 2):
        assert small_cache.encode(pa.array([random_text(seed)])).to_pylist() == [
            list(random_text(seed).encode())
        ]


def test_unrecognized_tokenizer_receives_unsplit_texts():
    config = json.loads(library(BYTE_TOKENIZER).to_str())
    config["normalizer"] = {"type": "Strip", "strip_left": True, "strip_right": True}
    encoded = tokenizing.library_encoder(json.dumps(config)).encode(
        pa.array([" one two "])
    )
    assert encoded.to_pylist() == [expected_ids(BYTE_TOKENIZER, "one two")]


@parametrize_tokenizers
def test_decoding_arbitrary_ids_matches_library(spark, name):
    rng = random.Random(1)
    id_lists = [
        rng.choices(range(upper_bound), k=200) for upper_bound in (300, 49_410, 52_000)
    ] + [[]]
    rows = [*enumerate(id_lists), (8, None), (9, [None, -1, 5])]
    encoded_df = make_df(spark, rows, "doc_id long, ids array<int>")
    decoded_df = bpe.decode_ids(encoded_df, tokenizer_path(name))
    actual = [text for _, text in listed(decoded_df, "doc_id", "decoded")]
    assert actual == [expected_text(name, ids) for ids in (*id_lists, [], [5])]


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    config = json.loads(library(WORD_TOKENIZER).to_str())
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode_texts(
            make_documents_df(spark, []), (tmp_path / "random.json").as_uri()
        )


def test_sample_is_stored_in_doc_id_order(spark, sample_dir):
    rows = sorted(read_sample_rows(sample_dir))
    ids = [
        np.array([*expected_ids(BYTE_TOKENIZER, text), 0], "<u4") for _, text in rows
    ]
    entries = zip(rows, accumulate(map(len, ids), initial=0), ids, strict=False)
    stored_df = queries.token_planes(spark, sample_dir)
    expected = [
        (row[0], start, len(token_ids), zlib.crc32(token_ids))
        for row, start, token_ids in entries
    ]
    assert listed(stored_df, *stored_df.columns) == expected


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_multi_file_store_round_trips_edge_cases_and_ignores_orphan_files(
    spark, tmp_path, plane_bits
):
    rows = [
        (None, "no id"),
        *enumerate(LONG_TEXTS + EDGE_CASE_TEXTS, -5),
        *[(2**62 + 1, "twice")] * 2,
    ]
    store_dir = tmp_path / "100% tokens"
    tokenizer = tokenizer_path(BYTE_TOKENIZER)
    options = {
        "end_id": 50256,
        "plane_bits": plane_bits,
        "block_ids": 1001,
        "file_ids": 5000,
    }
    token_store.write_token_store(
        make_documents_df(spark, rows[::-1]), str(store_dir), tokenizer, **options
    )
    assert len(list(store_dir.glob("*.planes"))) > 3
    Path(store_dir, "ids-00000000-000000-lost.planes").write_bytes(
        b"what a lost executor left"
    )

    ids = [[*expected_ids(BYTE_TOKENIZER, text), 50256] for _, text in rows]
    expected = list(
        zip(accumulate(map(len, ids), initial=0), (row[0] for row in rows), ids)
    )
    stored_df = token_store.read_token_store(spark, str(store_dir))
    assert listed(stored_df, "start", "doc_id", "ids") == expected
    with pytest.raises(FileExistsError):
        token_store.write_token_store(
            make_documents_df(spark, []), str(store_dir), tokenizer, end_id=0
        )


@pytest.mark.parametrize(
    "layout", [PlaneLayout(2, 8, 100), PlaneLayout(3, 1, 64), PlaneLayout(4, 1, 1000)]
)
def test_range_reads_use_only_required_blocks_and_detect_corruption(layout):
    ids = np.random.default_rng(1).integers(0, 2 ** (8 * layout.id_bytes - 1), 1000)
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, layout)
    writer.add(pa.array([7]), ids, np.array([1000]))
    writer.finish()
    content = bytearray(stream.getvalue())
    reader = PlaneReader(pa.BufferReader(content))
    for start, stop in [
        (0, 1000),
        (0, 0),
        (99, 101),
        (128, 192),
        (999, 1000),
        (1000, 1000),
    ]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()

    # Flip a bit to simulate corruption in the first frame.
    content[12] ^= 1
    assert (
        reader.ids(layout.block_ids, 1000).tolist() == ids[layout.block_ids :].tolist()
    )
    with pytest.raises(zstandard.ZstdError):
        reader.ids(0, 1)
    with pytest.raises(ValueError, match="not a complete file"):
        PlaneReader(pa.BufferReader(content[:-1]))
