"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

Each word's bytes are stored in a doubly linked list, and a priority queue of merge ranks selects the
next adjacent pair to merge, so a word of n bytes takes O(n log n) steps. The vocabulary is broadcast
and each partition is encoded locally, without a shuffle.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import DataFrame

from trackbed.llm.corpus import texts
from trackbed.llm.kernels import merges as kernels

# The split pattern implied by a byte-level pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"


@dataclass(frozen=True)
class Tokenizer:
    """Tokenizer data to broadcast to executors: the encoding ``rules`` and the decoding table (``spelling``)."""

    rules: SimpleNamespace
    spelling: SimpleNamespace


def load_tokenizer(filename: str, directory: str | None = None) -> Tokenizer:
    """Load a byte-level BPE tokenizer from ``filename`` in ``directory`` (default: ``$TOKENIZER_DIR``).

    Truncation, padding and post-processing settings are ignored. Any other unsupported option that
    would change the token ids raises ``ValueError``.
    """
    config = json.loads(
        Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
            encoding="utf-8"
        )
    )
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported = [
        option
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(option)
    ]
    unsupported += [
        key
        for token in added_tokens
        for key in ("single_word", "lstrip", "rstrip", "normalized")
        if token[key]
    ]
    if model["type"] != "BPE" or unsupported:
        raise ValueError(f"Unsupported tokenizer: {model['type']} with {unsupported}")
    added_ids = {token["content"]: token["id"] for token in added_tokens}
    return Tokenizer(
        _build_encoding_rules(config, added_ids),
        _build_decoding_table(model["vocab"] | added_ids, config["decoder"]),
    )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and a ``token_ids`` array.

    Null or empty text yields no tokens. Special tokens found in the text are mapped to their ids, but
    none are inserted. Rows are encoded independently, so duplicate rows and null ids are preserved.
    """
    broadcast_rules = docs.sparkSession.sparkContext.broadcast(tokenizer.rules)
    text_df = texts(docs).select("doc_id", "text")
    return text_df.mapInArrow(
        lambda batches: kernels.encode_batches(broadcast_rules.value, batches),
        _ENCODED_SCHEMA,
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row, returning ``doc_id``, ``token_ids`` and the ``decoded`` text.

    A byte-level decoder restores the normalized text. If the tokenizer has no decoder, the vocabulary
    strings are joined with spaces. Null arrays are treated as empty, and null or unknown ids are skipped.
    """
    broadcast_table = encoded_df.sparkSession.sparkContext.broadcast(tokenizer.spelling)
    tokens_df = encoded_df.selectExpr(
        "cast(doc_id AS bigint) AS doc_id", "cast(token_ids AS array<int>) AS token_ids"
    )
    return _cast_decoded_to_string(
        tokens_df.mapInArrow(
            lambda batches: kernels.decode_batches(broadcast_table.value, batches),
            _DECODED_SCHEMA,
        )
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Run the equivalent of ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    broadcast_rules, broadcast_table = map(
        docs.sparkSession.sparkContext.broadcast, (tokenizer.rules, tokenizer.spelling)
    )

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return kernels.decode_batches(
            broadcast_table.value,
            kernels.encode_batches(broadcast_rules.value, batches),
        )

    return _cast_decoded_to_string(
        texts(docs)
        .select("doc_id", "text")
        .mapInArrow(encode_and_decode, _DECODED_SCHEMA)
    )


def _cast_decoded_to_string(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.selectExpr(
        "doc_id", "token_ids", "make_valid_utf8(cast(decoded AS string)) AS decoded"
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next code point from U+0100."""
    fallback_code_points = count(0x100)
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


def _get_pipeline_steps(component: dict | None, sequence_key: str) -> list[dict]:
    return [] if component is None else component.get(sequence_key, [component])


def _get_word_pattern(pre_tokenizer: dict | None) -> str:
    match _get_pipeline_steps(pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"Unsupported pre-tokenizer: {pre_tokenizer}")


def _build_encoding_rules(config: dict, added_ids: dict[str, int]) -> SimpleNamespace:
    model = config["model"]
    normalizers = _get_pipeline_steps(config["normalizer"], "normalizers")
    for step in normalizers:
        kernels.normalizer(
            step
        )  # Fail fast on an unsupported normalizer, before any task starts.
    vocab = model["vocab"]
    word_suffix = model.get("end_of_word_suffix") or ""
    merge_pairs = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    ranks = [{} for _ in range(max(vocab.values()) + 2)]
    for rank, (left, right) in enumerate(merge_pairs):
        ranks[vocab[left]][vocab[right]] = rank
    return SimpleNamespace(
        added_ids=added_ids,
        normalizers=normalizers,
        word_pattern=_get_word_pattern(config["pre_tokenizer"]),
        splitting_only=json.dumps(
            config
            | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
        ),
        byte_ids=[vocab[char] for char in _bytes_to_unicode()],
        last_byte_ids=[vocab[char + word_suffix] for char in _bytes_to_unicode()],
        ranks=ranks,
        products=[vocab[left + right] for left, right in merge_pairs],
    )


def _build_decoding_table(
    vocab: dict[str, int], decoder: dict | None
) -> SimpleNamespace:
    if decoder is not None and decoder["type"] != "ByteLevel":
        raise ValueError(f"Unsupported decoder: {decoder['type']}")
    char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
    pieces = [None] * (max(vocab.values()) + 1)
    for token, token_id in vocab.items():
        is_byte_level = decoder is not None and char_to_byte.keys() >= set(token)
        pieces[token_id] = (
            bytes(char_to_byte[char] for char in token)
            if is_byte_level
            else token.encode()
        )
    return SimpleNamespace(
        pieces=pa.array(pieces, pa.binary()), separator=b" " if decoder is None else b""
    )
