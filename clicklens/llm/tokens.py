"""Byte-level token ids of whole texts."""

from __future__ import annotations

import base64
import re
from functools import cache

import numpy as np

# How the byte-level vocabulary divides a text before merging: contractions,
# letters, digits and other characters with the space before them, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Stands for one id wherever a text has it; the vocabulary file does not list it.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

# The pattern steps back through white space, which fails on very long stretches.
_LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


class Encoder:
    """Encodes texts with a ``.tiktoken`` vocabulary: a base64 token and its id per line."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
        self.undivided = tiktoken.Encoding("undivided", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        # What each id stands for.
        self.text = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.text[rank] = token

    def encode(self, text: str, special: bool = True) -> np.ndarray:
        """The ids of a text; a special token in it becomes its single id if ``special``."""
        allowed = set(SPECIAL_TOKENS) if special else set()
        found, at = [], 0
        for blank in _LONG_BLANK.finditer(text):
            # The last white space belongs to the word after it, unless the text is divided there.
            end = blank.end()
            if end < len(text) and not any(text.startswith(token, end) for token in allowed):
                end -= 1
            found += self.encoding.encode(text[at:blank.start()], allowed_special=allowed, disallowed_special=())
            found += self.undivided.encode_ordinary(text[blank.start():end])
            at = end
        found += self.encoding.encode(text[at:], allowed_special=allowed, disallowed_special=())
        return np.array(found, "<u4")


@cache
def encoder(path: str) -> Encoder:
    """The encoder for a file, loaded once per process."""
    return Encoder(path)
