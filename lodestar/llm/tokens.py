"""Byte-level BPE token ids of whole texts from a public vocabulary file."""

from __future__ import annotations

import json
import os
import re

import numpy as np
import tiktoken

#: Pre-tokenization pattern of the byte-level vocabulary.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: The pattern's expression for white space cannot match runs without end.  A longer run
#: is cut off here as the pattern would: its last character belongs to what follows.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{5000,}")


def default_vocabulary() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_symbols() -> dict[str, int]:
    """The printable stand-in character of every byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Encodes whole texts with a vocabulary file; build one per task.

    Strings of special tokens inside a text become those tokens.
    """

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as f:
            model = json.load(f)
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        symbols = _byte_symbols()
        ranks = {bytes(symbols[c] for c in token): i
                 for token, i in model["model"]["vocab"].items() if token not in special}
        self._bpe = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks,
                                      special_tokens=special)
        self._special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        #: Bytes of text behind every token id.
        self.widths = np.zeros(max([*ranks.values(), *special.values()]) + 1, dtype=np.int64)
        for token, i in ranks.items():
            self.widths[i] = len(token)
        for token, i in special.items():
            self.widths[i] = len(token.encode())

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids, little-endian unsigned 32-bit; null text has none."""
        if not text:
            ids = []
        elif LONG_SPACE.search(text):
            ids = [i for part in (self._special.split(text) if self._special else [text])
                   for i in self._encode_spaced(part)]
        else:
            ids = self._bpe.encode(text, allowed_special="all")
        return np.array(ids, dtype="<u4")

    def _encode_spaced(self, text: str) -> list[int]:
        """Ids of a text that is a special token or holds none."""
        ids, done = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self._bpe.encode(text[done:run.start()], allowed_special="all")
            ids += self._bpe._encode_single_piece(text[run.start():end])
            done = end
        return ids + self._bpe.encode(text[done:], allowed_special="all")
