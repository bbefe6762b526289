from __future__ import annotations

import json
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.errors import JobPreconditionError
from starmart.llm.blocks import TextBatch
from starmart.llm.elias_fano import EliasFano
from starmart.llm.queries import token_file_round_trip
from starmart.llm.token_files import TokenFiles
from starmart.llm.tokenizer import Encoder, get_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_stored_documents,
)

WORD_BPE = get_vocabulary_path("word_bpe_49k.json")
BYTE_BPE = get_vocabulary_path("byte_bpe_50k.json")

_FRAGMENTS = [*" \n\t\r.,'sAz1-é́  \u0085\x1cΣİ漢", "  ", " 's", "'ll", "<|endoftext|>"]


def encode_with_reference_tokenizer(texts) -> list[list[int]]:
    encodings = Tokenizer.from_file(WORD_BPE).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


@pytest.mark.parametrize("path", [WORD_BPE, BYTE_BPE])
@pytest.mark.parametrize("by_words", [True, False])
def test_encoder_matches_full_text_tokenization(path, by_words):
    encoder = Encoder(path, end_id=7, by_words=by_words)
    tokenizer = Tokenizer.from_file(path)

    @settings(max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        token_ids, offsets = encoder.encode(TextBatch.of(pa.array(texts)))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_matches_reference()


def test_rejects_tokenizer_incompatible_with_per_word_encoding(tmp_path):
    tokenizer_config = json.loads(Path(BYTE_BPE).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(JobPreconditionError, match="by_words"):
        Encoder(str(tmp_path / "prefixed.json"), end_id=0)


@settings(max_examples=200)
@given(
    st.lists(
        st.integers(-(2**63), 2**63 - 1) | st.integers(0, 50), min_size=1, max_size=40
    ),
    st.integers(1, 20),
)
def test_elias_fano_select_returns_original_values(values, repeats):
    values = sorted(values * repeats)
    indices = np.arange(len(values))[::-1]
    assert EliasFano.encode(values).select(indices).tolist() == values[::-1]


def test_elias_fano_offsets_use_near_optimal_space():
    offsets = np.cumsum(np.random.default_rng(0).geometric(1 / 1300, 100_000))
    encoded = EliasFano.encode(offsets)
    min_bits_per_offset = np.log2(np.e * offsets[-1] / len(offsets))
    assert (
        8 * len(encoded.low + encoded.high + encoded.samples) / len(offsets)
        < min_bits_per_offset + 1
    )
    assert (encoded.select(np.arange(len(offsets))) == offsets).all()
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])


def test_round_trip_matches_reference_tokenizer(spark, sample):
    docs = read_stored_documents(sample)
    token_ids = encode_with_reference_tokenizer(doc["text"] for doc in docs)
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc["doc_id"], start, len(doc_tokens), zlib.crc32(np.array(doc_tokens, "<u4")))
        for doc, doc_tokens, start in zip(docs, token_ids, starts)
    ]
    assert sorted(token_file_round_trip(spark, sample).collect()) == expected


def test_reads_sparse_doc_id_range_across_segments(spark, tmp_path, many_partitions):
    rows = [(n**5 - 10**9, generate_text(n, n % 50)) for n in range(300)]
    token_files = TokenFiles(spark, str(tmp_path)).write(
        documents(spark, rows), Encoder(WORD_BPE, 1), segment_bytes=400
    )
    token_ids = encode_with_reference_tokenizer(text for _, text in rows)
    starts = list(accumulate(map(len, token_ids), initial=0))
    actual = sorted(token_files.documents(rows[100][0] - 1, rows[120][0]).collect())
    assert [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist())
        for row in actual
    ] == [(rows[n][0], starts[n], token_ids[n]) for n in range(100, 121)]
    assert (
        token_files.segments().count() > 50
        and token_files.documents(rows[7][0] + 1, rows[8][0] - 1).count() == 0
    )


def test_handles_edge_cases_and_empty_input(spark, tmp_path, odd, nothing):
    encoder = Encoder(WORD_BPE, 1)
    actual = (
        TokenFiles(spark, f"{tmp_path}/odd")
        .write(odd, encoder)
        .documents()
        .orderBy("start")
        .collect()
    )
    rows_with_id = [row for row in EDGE_CASE_ROWS if row[0] is not None]
    expected = sorted(
        zip(
            (row[0] for row in rows_with_id),
            encode_with_reference_tokenizer(row[1] for row in rows_with_id),
        )
    )
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in expected]
    assert (
        sorted((row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual)
        == expected
    )
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    assert (
        TokenFiles(spark, f"{tmp_path}/empty")
        .write(nothing, encoder)
        .documents()
        .count()
        == 0
    )
