"""Test byte-pair encoding against the Hugging Face tokenizers library."""

import json
import os
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import (
    TextGenerator,
    as_multiset,
    make_documents_df,
    with_edge_case_rows,
)
from trackbed.llm import bpe
from trackbed.llm.kernels.merges import apply_merges

TEXTS = [
    TextGenerator().text(),
    "It's THEY'RE we'Ve don't 3.14 <|endoftext|>x<|startoftext|><|endoftext|> <|ENDOFTEXT|>",
    "a" * 20_001,
    "ΣΑΣ Σ ǅ ﬁ Å ｆｕｌｌ 한국어 \u1112\u1161\u11ab 👩‍👩‍👧 \u200b\u180e\ufeff\u3000 ½ ٣",
    " ".join(f"a{chr(code)}B" for code in range(0x250)),
    "Recent letters and marks: a\U000323b0b \ua7cb1 á\u0898\u0323",
]


def load_reference_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_and_decoded_text_match_reference(spark, name):
    rows = with_edge_case_rows(TEXTS)
    tokenizer = bpe.load_tokenizer(name)
    reference = load_reference_tokenizer(name)
    encoded = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    actual = bpe.round_trip(make_documents_df(spark, rows), tokenizer).collect()
    assert as_multiset(actual) == as_multiset(
        (doc_id, ids, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    )


def test_byte_level_round_trip_is_lossless(spark):
    rows = with_edge_case_rows(TEXTS)
    tokenizer = bpe.load_tokenizer("byte_bpe_50k.json")
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), tokenizer), tokenizer
    ).select("doc_id", "decoded")
    assert as_multiset(decoded_df.collect()) == as_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decode_skips_null_and_unknown_ids_and_replaces_incomplete_utf8(spark):
    reference = load_reference_tokenizer("byte_bpe_50k.json")
    hello_id = reference.token_to_id("hello")
    lead_byte_id = reference.token_to_id("Ã")
    rows = [(1, None), (2, [hello_id, None, -5, 10**6, hello_id]), (3, [lead_byte_id])]
    encoded_df = spark.createDataFrame(rows, "doc_id bigint, token_ids array<int>")
    decoded_df = bpe.decode(
        encoded_df, bpe.load_tokenizer("byte_bpe_50k.json")
    ).orderBy("doc_id")
    assert [row.decoded for row in decoded_df.collect()] == ["", "hellohello", "\ufffd"]


def test_rejects_unsupported_option_that_affects_token_ids(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
            encoding="utf-8"
        )
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.load_tokenizer("other.json", str(tmp_path))


@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.lists(st.tuples(*[st.integers(0, 6)] * 2), unique=True, max_size=9),
)
def test_priority_queue_merges_match_full_rescan(symbols, pairs):
    ranks = [
        {right: rank for rank, (first, right) in enumerate(pairs) if first == left}
        for left in range(13)
    ]
    expected = list(symbols)
    while candidates := [
        (pairs.index(pair), i)
        for i, pair in enumerate(zip(expected, expected[1:]))
        if pair in pairs
    ]:
        rank, i = min(candidates)
        expected[i : i + 2] = [3 + rank]
    assert apply_merges(symbols, ranks, list(range(3, 12))) == expected
