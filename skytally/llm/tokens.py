"""Tokenizers in tasks: built once for each worker from the text of a vocabulary file."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

#: How this kind of byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space this long overflows the stack of tiktoken's pattern matcher.
_LONG_GAP = re.compile(r"\s{20000}")


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level BPE files write for each byte: itself if printable, else the next from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteTokenizer:
    """Ids of a byte-level BPE file (JSON), as the ``tokenizers`` library gives them.

    tiktoken finds the same ids in a quarter of the time. Texts with extremely
    long runs of white space, which it cannot take, go to ``tokenizers``. With
    ``special`` the file's added tokens are found in texts; without it they are
    plain text.
    """

    def __init__(self, file: str, special: bool):
        content, letters = json.loads(file), _byte_letters()
        added = {t["content"]: t["id"] for t in content["added_tokens"]}
        words = {w: i for w, i in content["model"]["vocab"].items() if w not in added}
        self.bytes = {i: bytes(letters[c] for c in w) for w, i in words.items()}
        self._plain = Tokenizer.from_str(file)
        self._plain.encode_special_tokens = not special
        self._special = set(added) if special else set()
        ranks = {token: i for i, token in self.bytes.items()}
        self._fast = tiktoken.Encoding(
            "corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added if special else {}
        )

    def encode(self, text: str) -> list[int]:
        if len(text) >= 20_000 and _LONG_GAP.search(text):
            return self._plain.encode(text, add_special_tokens=False).ids
        return self._fast.encode(text, allowed_special=self._special, disallowed_special=())


@lru_cache(maxsize=2)
def byte_tokenizer(file: str, special: bool) -> ByteTokenizer:
    return ByteTokenizer(file, special)


class PieceTokenizer:
    """Ids of a SentencePiece model with byte fallback."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = {i: self._token(self._model.id_to_piece(i)) for i in range(self._model.get_piece_size())}

    @staticmethod
    def _token(piece: str) -> bytes:
        if re.fullmatch("<0x[0-9A-F]{2}>", piece):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode()

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)


@lru_cache(maxsize=1)
def piece_tokenizer(model: bytes) -> PieceTokenizer:
    return PieceTokenizer(model)


def lengths(tokens: dict[int, bytes]) -> np.ndarray:
    """The number of bytes of each id."""
    found = np.zeros(max(tokens) + 1, dtype=np.int64)
    found[list(tokens)] = [len(t) for t in tokens.values()]
    return found
