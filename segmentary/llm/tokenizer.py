"""Byte-level BPE encoding of whole texts, from a tokenizer's JSON file.

The file is read where the job is planned and travels with the tasks, so
executors need no path of their own.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode's white space, 10,000 characters or more.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` of ``folder``, which defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary, and that byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def byte_encoder(file: str, pattern: str = SPLIT) -> tiktoken.Encoding:
    """An encoder whose ranks are the ids of the file's vocabulary."""
    parts = json.loads(file)
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    of = printable_bytes()
    ranks = {bytes(of[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


class ByteBpe:
    """Encodes whole texts; the strings of special tokens inside a text become those tokens, unless ``special`` is false.

    The pattern that splits texts into words looks ahead at the end of white
    space, which the encoder cannot do in very long runs. Such a run is a word
    of its own but for its last character, which belongs to what follows, so
    it is cut out here and encoded whole.
    """

    def __init__(self, file: str, special: bool = True) -> None:
        self._words, self._whole = byte_encoder(file), byte_encoder(file, r"(?s).+")
        self._allowed = {"allowed_special": "all"} if special else {"disallowed_special": ()}

    def __call__(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for run in LONG_BLANK.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            parts += [self._words.encode_to_numpy(text[at : run.start()], **self._allowed), self._whole.encode_to_numpy(text[run.start() : end])]
            at = end
        rest = self._words.encode_to_numpy(text[at:], **self._allowed)
        return np.concatenate([*parts, rest]) if parts else rest
