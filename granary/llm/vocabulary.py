"""Read a public byte-level vocabulary and encode the fields of a text with it."""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

#: The white space of Unicode, which the split pattern's \s stands for.
SPACE = r"\t-\r \x85\xa0  -     　"
#: White space and what follows it up to the next.  No token reaches across a field's end.
FIELD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: How byte-level vocabularies of this family split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Fields that a task remembers before it starts anew.
REMEMBERED = 500_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in such a vocabulary's file."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load_encoding(path: str) -> tiktoken.Encoding:
    """An encoder for the vocabulary in a tokenizer file whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    special = {t["content"]: t["id"] for t in told.get("added_tokens", [])}
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in t): i for t, i in told["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class FieldIds(dict):
    """The ids of each field as little-endian 32-bit numbers, worked out when first asked for."""

    def __init__(self, encoding: tiktoken.Encoding) -> None:
        super().__init__()
        self.encoding = encoding

    def ids(self, field: str) -> list[int]:
        if "<|" in field:
            return self.encoding.encode(field, allowed_special="all")
        return self.encoding.encode_ordinary(field)

    def __missing__(self, field: str) -> bytes:
        found = np.array(self.ids(field), dtype="<u4").tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        self[field] = found
        return found


class FieldCounts(FieldIds):
    """The number of ids of each field."""

    def __missing__(self, field: str) -> int:
        found = len(self.ids(field))
        if len(self) >= REMEMBERED:
            self.clear()
        self[field] = found
        return found


#: What this worker remembers from task to task, by kind and file.
_known: dict[tuple[type, str], FieldIds] = {}


def remembered(kind: type, path: str) -> FieldIds:
    if (kind, path) not in _known:
        _known[kind, path] = kind(load_encoding(path))
    return _known[kind, path]
