"""BPE kernels for merging the symbols of a word and for encoding and decoding Arrow batches."""

from __future__ import annotations

import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from heapq import heapify, heappop, heappush
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from trackbed.kernels.arrays import to_list_array
from trackbed.llm.kernels.batches import rebatch_by_bytes

BLOCK_BYTES = 1 << 20
DECODE_BATCH_ROWS = 256
MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_LENGTH = 64

# Code points up to U+0377 were assigned long ago, so only higher ones need a Unicode version check.
RECENT_UNICODE_PATTERN = re.compile(r"[^\x00-\u0377]")


def apply_merges(
    symbols: list[int], ranks: list[dict[int, int]], merged_ids: list[int]
) -> list[int]:
    """Merge adjacent symbols, lowest rank first, breaking ties by leftmost position.

    ``ranks[left][right]`` is a pair's rank and ``merged_ids[rank]`` is the resulting symbol. The last
    entry of ``ranks`` must be empty, because the sentinel -1 marks both list ends and removed positions.
    """
    symbols = [-1, *symbols, -1]
    size = len(symbols)
    prev_pos = list(range(-1, size - 1))
    next_pos = list(range(1, size + 1))
    heap = [
        (rank, pos)
        for pos in range(1, size - 2)
        if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
    ]
    heapify(heap)
    while heap:
        rank, pos = heappop(heap)
        right = next_pos[pos]
        if ranks[symbols[pos]].get(symbols[right]) != rank:
            continue  # Stale entry: a merge has changed this pair since it was queued.
        merged = symbols[pos] = merged_ids[rank]
        symbols[right] = -1
        left, right = prev_pos[pos], next_pos[right]
        next_pos[pos], prev_pos[right] = right, pos
        if (rank := ranks[symbols[left]].get(merged)) is not None:
            heappush(heap, (rank, left))
        if (rank := ranks[merged].get(symbols[right])) is not None:
            heappush(heap, (rank, pos))
    return [symbol for symbol in symbols if symbol >= 0]


class WordEncodingCache(dict):
    """A bounded cache mapping each word to its token ids, packed as 32-bit integers."""

    def __init__(self, rules: SimpleNamespace):
        self.rules = rules

    def __missing__(self, word: str) -> bytes:
        rules, word_bytes = self.rules, word.encode()
        symbols = [rules.byte_ids[byte] for byte in word_bytes]
        symbols[-1] = rules.last_byte_ids[word_bytes[-1]]
        token_ids = array(
            "i", apply_merges(symbols, rules.ranks, rules.products)
        ).tobytes()
        if len(self) >= MAX_CACHED_WORDS:
            # Evict the newest half, since frequent words tend to be cached first.
            for _ in range(MAX_CACHED_WORDS // 2):
                self.popitem()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = token_ids
        return token_ids


def normalizer(step: dict) -> Callable[[str], str]:
    """Build the normalization function for one normalizer entry in a tokenizer file."""
    if step["type"] in ("NFC", "NFD", "NFKC", "NFKD"):
        return partial(unicodedata.normalize, step["type"])
    if step["type"] == "Lowercase":
        # The tokenizers library lowercases per character, whereas Python special-cases a word-final sigma.
        return lambda text: text.replace("Σ", "σ").lower()
    if step["type"] == "Replace":
        pattern = step["pattern"].get("Regex") or regex.escape(
            step["pattern"]["String"]
        )
        return partial(regex.compile(pattern).sub, step["content"].replace("\\", r"\\"))
    raise ValueError(f"Unsupported normalizer: {step['type']}")


def make_word_splitter(rules: SimpleNamespace) -> Callable[[str], list[str]]:
    """Return a function that normalizes text and splits it into words.

    Python and the tokenizers library use different Unicode versions. In the rare case that a text contains a
    character they may disagree on, it falls back to the library's slower normalizer and pre-tokenizer.
    """
    normalizers = [normalizer(step) for step in rules.normalizers]
    find_words = regex.compile(rules.word_pattern).findall
    fallback_tokenizer = tokenizers.Tokenizer.from_str(rules.splitting_only)

    def split(text: str) -> list[str]:
        if any(
            unicodedata.category(char) == "Cn" or unicodedata.combining(char)
            for char in set(RECENT_UNICODE_PATTERN.findall(text))
        ):
            text = (
                fallback_tokenizer.normalizer.normalize_str(text)
                if normalizers
                else text
            )
            return [
                text[start:stop]
                for _, (
                    start,
                    stop,
                ) in fallback_tokenizer.pre_tokenizer.pre_tokenize_str(text)
            ]
        for normalize in normalizers:
            text = normalize(text)
        return find_words(text)

    return split


def encode_batches(
    rules: SimpleNamespace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize each batch, replacing the ``text`` column with ``token_ids``."""
    encode_word = WordEncodingCache(rules).__getitem__
    split_words = make_word_splitter(rules)
    added_token_pattern = regex.compile(r"(\L<tokens>)", tokens=rules.added_ids)

    def encode(text: str) -> bytes:
        chunks = []
        segments = (
            added_token_pattern.split(text)
            if any(token in text for token in rules.added_ids)
            else [text]
        )
        for i, segment in enumerate(segments):
            if i % 2:
                chunks.append(array("i", [rules.added_ids[segment]]).tobytes())
            else:
                chunks.extend(map(encode_word, split_words(segment)))
        return b"".join(chunks)

    for block in rebatch_by_bytes(batches, "text", BLOCK_BYTES):
        encoded_docs = [encode(text) for text in block["text"].to_pylist()]
        token_ids = pa.array(np.frombuffer(b"".join(encoded_docs), np.int32))
        lengths = [
            len(encoded_doc) // token_ids.type.byte_width
            for encoded_doc in encoded_docs
        ]
        yield block.drop_columns("text").append_column(
            "token_ids", to_list_array(token_ids, lengths)
        )


def decode_batches(
    decoding_table: SimpleNamespace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append a binary ``decoded`` column by joining the vocabulary entries for ``token_ids``. Unknown ids are skipped."""
    pieces = decoding_table.pieces
    separator = pa.scalar(decoding_table.separator, pa.binary())
    for batch in batches:
        for start in range(0, len(batch), DECODE_BATCH_ROWS):
            block = batch.slice(start, DECODE_BATCH_ROWS)
            token_ids = block["token_ids"].flatten().fill_null(-1).to_numpy()
            lengths = pc.list_value_length(block["token_ids"]).fill_null(0).to_numpy()
            tokens = pieces.take(
                pa.array(token_ids, mask=(token_ids < 0) | (token_ids >= len(pieces)))
            )
            if tokens.null_count:
                row_indices = np.repeat(np.arange(len(block)), lengths)[
                    tokens.is_valid().to_numpy(zero_copy_only=False)
                ]
                tokens = tokens.drop_null()
                lengths = np.bincount(row_indices, minlength=len(block))
            yield block.append_column(
                "decoded", pc.binary_join(to_list_array(tokens, lengths), separator)
            )
