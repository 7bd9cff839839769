"""Count tokens with a transducer that is compiled from a public vocabulary."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from granary.llm.vocabulary import FIELD, FieldCounts, remembered

#: Characters that are mapped at once.
CHUNK = 1 << 16


class ChunkMap(NamedTuple):
    """What reading a chunk does, whatever state the transducer is in when it arrives.

    The transducer is back in its start state wherever a field ends, and each
    transition over a whole field emits that field's number of tokens.  Only a
    chunk's first and last fields depend on its neighbours: ``head`` is still
    to be read from the state that arrives, ``count`` tokens are emitted after
    it, and ``tail`` is the state that is left.  ``tail`` is None if no field
    ends in the chunk; ``head`` is then all of it.
    """

    head: str
    count: int
    tail: str | None


def chunk_map(text: str, emitted: Callable[[str], int]) -> ChunkMap:
    fields = FIELD.findall(text)
    if len(fields) < 2:
        return ChunkMap(text, 0, None)
    return ChunkMap(fields[0], sum(map(emitted, fields[1:-1])), fields[-1])


def compose(left: ChunkMap, right: ChunkMap, emitted: Callable[[str], int]) -> ChunkMap:
    """The map of two chunks read one after the other; grouping does not matter."""
    if left.tail is None and right.tail is None:
        return chunk_map(left.head + right.head, emitted)
    if left.tail is None:
        start = chunk_map(left.head + right.head, emitted)
        if start.tail is None:
            return ChunkMap(start.head, right.count, right.tail)
        return ChunkMap(start.head, start.count + emitted(start.tail) + right.count, right.tail)
    middle = chunk_map(left.tail + right.head, emitted)
    if right.tail is None:
        if middle.tail is None:
            return ChunkMap(left.head, left.count, middle.head)
        return ChunkMap(left.head, left.count + emitted(middle.head) + middle.count, middle.tail)
    closed = emitted(middle.head) + middle.count + (emitted(middle.tail) if middle.tail is not None else 0)
    return ChunkMap(left.head, left.count + closed + right.count, right.tail)


def count_tokens(text: str | None, emitted: Callable[[str], int], chunk: int = CHUNK) -> int:
    """Tokens of a whole text: its chunks' maps are composed pairwise, level by level."""
    if not text:
        return 0
    if len(text) <= chunk:
        return sum(map(emitted, FIELD.findall(text)))
    maps = [chunk_map(text[i : i + chunk], emitted) for i in range(0, len(text), chunk)]
    while len(maps) > 1:
        pairs = [compose(a, b, emitted) for a, b in zip(maps[::2], maps[1::2])]
        maps = pairs + maps[len(pairs) * 2 :]
    whole = maps[0]
    return (emitted(whole.head) if whole.head else 0) + whole.count + (emitted(whole.tail) if whole.tail else 0)


def add_token_counts(docs: DataFrame, tokenizer: str, name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of ``text`` under the vocabulary in the file ``tokenizer``.

    No text is cut, and no begin or end token is added.  A null or empty text
    has none.  The file must be readable under the same path on every machine.
    """

    @pandas_udf("bigint")
    def counted(texts: pd.Series) -> pd.Series:
        emitted = remembered(FieldCounts, tokenizer).__getitem__
        return pd.Series([count_tokens(t, emitted) for t in texts], dtype="int64")

    return docs.select(*[c for c in docs.columns if c != name], counted(F.col("text")).alias(name))
