"""Byte-level BPE ids of texts of any length, read from a tokenizer file.

The merge ranks come from a ``tokenizers`` JSON file of the plain byte-level
kind and run in ``tiktoken``, which gives the same ids several times faster.

Long texts are encoded in overlapping chunks. Two neighbouring chunks are
spliced at a position where both encodings start a token and which starts a
pre-token in any context (see ``_proven``); if their overlap has none, it is
widened. So the ids equal those of the whole text encoded at once, while
memory stays near one chunk.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import tiktoken
import tokenizers

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 128

# The split pattern of byte-level BPE tokenizers of this kind.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")


def default_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_of_symbol() -> dict[str, int]:
    """The printable stand-in of each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _proven(before: str, after: str) -> bool:
    """Whether a pre-token starts between two characters whatever surrounds them.

    No alternative of the split pattern goes on from a letter to another kind
    of character, from a number to another kind, or from any visible character
    to white space.
    """
    if before.isspace():
        return False
    return after.isspace() or (before.isascii() and after.isascii() and before.isalnum()
                               and (not after.isalnum() or before.isalpha() != after.isalpha()))


class ByteTokenizer:
    """Ids as the ``tokenizers`` library gives them without added special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if (model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
                or not split.get("use_regex", True) or spec["normalizer"]):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.path = path
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = _byte_of_symbol()
        ranks = {bytes(byte_of[c] for c in piece): rank for piece, rank in model["vocab"].items()
                 if piece not in self.special}
        self.size = max([*ranks.values(), *self.special.values()]) + 1
        self._ranks = ranks
        self._bpe = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN,
                                      mergeable_ranks=ranks, special_tokens=self.special)

    def pieces(self, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Iterator[np.ndarray]:
        """Consecutive id arrays that together are the ids of ``text``."""
        if len(text) <= chunk:
            yield self._encode(text)
            return
        at = 0
        for string in self._special_strings(text):
            yield from self._spliced(text[at:string[0]], chunk, overlap)
            yield np.array([string[1]], dtype=np.uint32)
            at = string[2]
        yield from self._spliced(text[at:], chunk, overlap)

    def ids(self, text: str) -> np.ndarray:
        return np.concatenate([*self.pieces(text), np.zeros(0, np.uint32)])

    def count(self, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
        return sum(len(ids) for ids in self.pieces(text, chunk, overlap))

    def starting_with(self, prefix: bytes) -> np.ndarray:
        """Which ids stand for bytes that begin with ``prefix``."""
        out = np.zeros(self.size, bool)
        out[[rank for piece, rank in self._ranks.items() if piece.startswith(prefix)]] = True
        return out

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self._bpe.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # the pattern's search gives up on white space of a million characters
            return np.array(tokenizers.Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids, np.uint32)

    def _special_strings(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(start, id, end) of special strings in the text, from left to right."""
        at = 0
        while True:
            found = [(k, -len(s), s) for s in self.special if (k := text.find(s, at)) >= 0]
            if not found:
                return
            start, _, string = min(found)
            at = start + len(string)
            yield start, self.special[string], at

    def _spliced(self, text: str, chunk: int, overlap: int) -> Iterator[np.ndarray]:
        at = 0
        while len(text) - at > chunk:
            end, wide = at + chunk, overlap
            left = self._encode(text[at:end])
            while (cut := self._common_start(text, at, end, left, wide)) is None:
                if wide < end - at:
                    wide = min(4 * wide, end - at)
                elif end < len(text):
                    end = min(len(text), at + 2 * (end - at))
                    left = self._encode(text[at:end])
                else:
                    yield left
                    return
            taken, at = cut
            yield left[:taken]
        yield self._encode(text[at:])

    def _common_start(self, text: str, at: int, end: int, left: np.ndarray, wide: int) -> tuple[int, int] | None:
        """The last proven position in the overlap that starts a token in both chunks.

        Returns how many ids of the left chunk lie before it, and the position.
        """
        begin = max(at + 1, end - wide)
        places = [k for k in range(end - 1, begin, -1) if _proven(text[k - 1], text[k])]
        if not places:
            return None
        right = self._token_starts(self._encode(text[begin:end]), 0)
        tail = len(text[begin:end].encode("utf-8", "replace"))
        # Byte offsets of the left chunk's last tokens, counted back from its end.
        sizes, back, starts = len(left), 0, {}
        while sizes and back <= tail:
            sizes -= 1
            back += self._width(left[sizes])
            starts[back] = sizes
        for k in places:
            from_end = len(text[k:end].encode("utf-8", "replace"))
            if from_end in starts and tail - from_end in right:
                return starts[from_end], k
        return None

    def _width(self, token: int) -> int:
        return len(self._bpe.decode_single_token_bytes(int(token)))

    def _token_starts(self, ids: np.ndarray, at: int) -> set[int]:
        starts = set()
        for token in ids:
            starts.add(at)
            at += self._width(token)
        return starts


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of a file, read once per Python process."""
    return ByteTokenizer(path)
