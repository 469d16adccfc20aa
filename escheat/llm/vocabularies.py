"""Load pretrained tokenizers as a text-to-ids encoder and a table of the bytes for each token id."""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken

# The standard byte-level BPE pre-tokenization pattern: contractions, words, numbers, symbols and whitespace.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s"
)
# That pattern backtracks through non-trailing whitespace and fails on a run of a million spaces. It never groups the
# last whitespace character of such a run with the rest, so a long text can safely be split at those positions.
_BEFORE_LAST_WHITESPACE = re.compile(
    r"(?<=[^\S\x1c-\x1f])(?=[^\S\x1c-\x1f][\S\x1c-\x1f])"
)
_LONG_TEXT_THRESHOLD = 100_000
_SPACE_MARK = "▁"


@dataclass(frozen=True)
class Tokenizer:
    """A loaded tokenizer. ``encode`` returns token ids, adding a prefix space and treating special tokens as text."""

    encode: Callable[[str], np.ndarray]
    spellings: pa.BinaryArray


def _build_char_to_byte_map() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Printable bytes represent themselves; the rest start at U+0100."""
    placeholder_code_points = count(0x100)
    return {
        chr(
            byte
            if byte > 0x20 and chr(byte).isprintable()
            else next(placeholder_code_points)
        ): byte
        for byte in range(256)
    }


def _load_byte_level_bpe(content: bytes) -> Tokenizer:
    config = json.loads(content)
    char_to_byte = _build_char_to_byte_map()
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(
            "a JSON tokenizer must be byte-level BPE with the standard split and no normalizer"
        )
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merged_ids = [model["vocab"]["".join(merge)] for merge in merges]
    if merged_ids != sorted(set(merged_ids)):
        raise ValueError(
            "the ids of a byte-level tokenizer must follow the order of its merges"
        )

    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        bytes(map(char_to_byte.get, token)): rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    encoding = tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )

    def encode(text: str) -> np.ndarray:
        chunks = (
            _BEFORE_LAST_WHITESPACE.split(f" {text}")
            if len(text) > _LONG_TEXT_THRESHOLD
            else [f" {text}"]
        )
        return np.concatenate(
            [encoding.encode_to_numpy(chunk, disallowed_special=()) for chunk in chunks]
        )

    bytes_by_rank = {rank: token_bytes for token_bytes, rank in ranks.items()}
    return Tokenizer(
        encode,
        pa.array(
            [bytes_by_rank.get(rank, b"") for rank in range(max(bytes_by_rank) + 1)]
        ),
    )


def _load_sentencepiece(content: bytes) -> Tokenizer:
    model = sentencepiece.SentencePieceProcessor(model_proto=content, num_threads=1)

    def id_to_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:-1])
            if model.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )

    token_bytes = pa.array(
        [id_to_bytes(token_id) for token_id in range(model.vocab_size())]
    )
    return Tokenizer(lambda text: np.array(model.encode(text), np.int32), token_bytes)


class TokenizerFile(NamedTuple):
    """An in-memory byte-level BPE ``.json`` or SentencePiece ``.model`` file, so executors need no file access."""

    suffix: str
    content: bytes

    @staticmethod
    def read(path: str | Path) -> "TokenizerFile":
        return TokenizerFile(Path(path).suffix, Path(path).read_bytes())

    def load(self) -> Tokenizer:
        return (
            _load_byte_level_bpe(self.content)
            if self.suffix == ".json"
            else _load_sentencepiece(self.content)
        )
