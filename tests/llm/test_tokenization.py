"""Tests for encoding and decoding against naive BPE merging and the sentencepiece library."""

from __future__ import annotations

import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from salesmart.llm.backtracking import (
    Segmenter,
    apply_bpe_merges,
    find_reachable_pieces,
)
from salesmart.llm.jobs import TOKENIZER_FILE
from salesmart.llm.piece_model import read_piece_model
from salesmart.llm.tokenization import PieceTokenizer
from tests.llm.support import documents, edge_case_rows

FRAGMENTS = (
    *" " * 3,
    "  ",
    *"\n\t\r\0ae.*=-1▁😀漢éßя́�\U0010ffff",
    "th",
    "ing",
    "<s>",
    "<0x41>",
)


@pytest.fixture(scope="module")
def model_path():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer(model_path):
    return PieceTokenizer(model_path)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=str(model_path))


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 4), min_size=1
    ),
    st.text("aaabbc", max_size=40),
)
def test_backtracking_matches_bpe_merges_for_any_vocabulary_including_ties(
    merges, text
):
    scores = {"a": 0, **merges}
    assert Segmenter(find_reachable_pieces(scores)).split(text) == apply_bpe_merges(
        text, scores
    )


def test_encode_and_decode_match_sentencepiece(spark, tokenizer, library):
    rng = Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(1500)]
    texts += [
        char * count + suffix
        for char in " =a."
        for count in range(70)
        for suffix in ("", "the")
    ]
    docs_df = documents(
        spark, [*enumerate([*texts, "abcde" * 20_000]), *edge_case_rows()]
    )
    encoded_df = docs_df.select("text", tokenizer.encode(docs_df.text).alias("ids"))
    round_trip_df = encoded_df.select(
        "*", tokenizer.decode(encoded_df.ids), tokenizer.round_trip(docs_df.text)
    )
    for text, ids, decoded, round_trip in round_trip_df.coalesce(1).collect():
        assert ids == library.encode(text or "", add_bos=True, add_eos=True)
        assert decoded == library.decode(ids)
        assert round_trip == (ids, decoded)


def test_decoding_arbitrary_ids_matches_sentencepiece(tokenizer, library):
    rng = Random(2)
    id_pools = (
        range(3),
        range(3, 259),
        range(131, 259),
        (229, 153, 132, 259, 28705),
        range(32_000),
    )
    id_lists = [
        [rng.choice(rng.choice(id_pools)) for _ in range(n % 7 + 1)]
        for n in range(5000)
    ]
    assert tokenizer.decoder().decode_all(
        pa.array(id_lists)
    ).to_pylist() == library.decode(id_lists)


def test_decode_handles_null_arrays_and_null_ids(spark, tokenizer):
    ids_df = spark.sql(
        "VALUES (NULL), (array()), (array(1, NULL, 264)) AS lists(ids)"
    ).coalesce(1)
    assert ids_df.select(tokenizer.decode(F.col("ids"))).collect() == [
        (None,),
        ("",),
        ("a",),
    ]


def test_bos_and_eos_tokens_are_optional(model_path):
    encoder = PieceTokenizer(model_path, begin_and_end=False).encoder()
    assert (encoder.encode(""), encoder.encode("a")) == (
        b"",
        (264).to_bytes(4, "little"),
    )


def test_rejects_non_bpe_model(tmp_path):
    # Synthetic model with a single piece and default settings.
    (tmp_path / "other.model").write_bytes(b"\n\x03\n\x01a")
    with pytest.raises(ValueError, match="another algorithm than BPE"):
        read_piece_model(tmp_path / "other.model")
