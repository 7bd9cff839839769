"""Pack documents into as few token sequences of fixed length as possible."""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StructField, StructType

from granary.llm.text import materialise
from granary.llm.vocabulary import FIELD, FieldIds, remembered

PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


def pieces_of(text: str | None, fields: FieldIds, end_id: int, capacity: int) -> list[tuple[int, int, int, int]]:
    """Number, start, length and checksum of a document's pieces; all but the first are full."""
    ids = b"".join(map(fields.__getitem__, FIELD.findall(text or ""))) + end_id.to_bytes(4, "little")
    total = len(ids) // 4
    first = total % capacity or capacity
    cuts = [0, *range(first, total + 1, capacity)]
    return [(n, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def cut_into_pieces(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """One row per piece of each document, with the other columns of ``docs`` kept but for ``text``."""

    @pandas_udf(PIECES)
    def cut(texts: pd.Series) -> pd.Series:
        fields = remembered(FieldIds, tokenizer)
        names = ("piece", "start", "length", "ids_crc32")
        return pd.Series([[dict(zip(names, p)) for p in pieces_of(t, fields, end_id, capacity)] for t in texts])

    others = [c for c in docs.columns if c not in ("text", "piece", "start", "length", "ids_crc32")]
    return docs.select(*others, F.explode(cut("text")).alias("_piece")).select(*others, "_piece.*")


class Bins:
    """Documents in bins, improved by exchanges that make full bins fuller."""

    def __init__(self, lengths: list[int], capacity: int) -> None:
        self.lengths, self.capacity = lengths, capacity
        self.items: list[list[int]] = []
        self.gaps: list[int] = []
        self._fill()

    def _fill(self) -> None:
        """A first packing: longest first, each into the fullest bin that takes it."""
        by_gap: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        open_gaps = 0  # bit g is set if a bin has a gap of g
        for i in sorted(range(len(self.lengths)), key=self.lengths.__getitem__, reverse=True):
            size = self.lengths[i]
            fits = open_gaps >> size
            if fits:
                gap = size + (fits & -fits).bit_length() - 1
                at = by_gap[gap].pop()
                if not by_gap[gap]:
                    open_gaps ^= 1 << gap
            else:
                at, gap = len(self.items), self.capacity
                self.items.append([])
                self.gaps.append(gap)
            self.items[at].append(i)
            self.gaps[at] = gap - size
            by_gap[gap - size].append(at)
            open_gaps |= 1 << (gap - size)

    def improve(self) -> None:
        """Empty bins by moves and by one-for-one and two-for-one exchanges.

        The emptiest bin gives.  An exchange moves tokens from it to a fuller
        bin, which raises the sum of squared fills, so the search ends.  It
        stops early when the gaps left are smaller than a bin.
        """
        givers = sorted((b for b in range(len(self.gaps)) if self.gaps[b]), key=self.gaps.__getitem__)
        while givers and sum(self.gaps[b] for b in givers) >= self.capacity:
            giver = givers.pop()
            for taker in givers:
                while self.items[giver] and self.gaps[taker] and self._exchange(giver, taker):
                    pass
                if not self.items[giver]:
                    break
            givers = sorted((b for b in givers if self.gaps[b]), key=self.gaps.__getitem__)

    def _exchange(self, giver: int, taker: int) -> bool:
        """The exchange that fills the taker most, if any does."""
        size, gap = self.lengths, self.gaps[taker]
        own = sorted((size[i], (i,)) for i in self.items[giver])
        pairs = sorted((a + b, (i, j)) for n, (a, (i,)) in enumerate(own) for b, (j,) in own[n + 1 :])
        best: tuple[int, tuple[int, ...], int | None] = (0, (), None)
        for offers, back in ((own, None), *((o, j) for j in self.items[taker] for o in (own, pairs))):
            returned = 0 if back is None else size[back]
            at = bisect_right(offers, gap + returned, key=lambda x: x[0]) - 1
            if at >= 0 and offers[at][0] - returned > best[0]:
                best = (offers[at][0] - returned, offers[at][1], back)
        gained, given, back = best
        if not gained:
            return False
        self.items[giver] = [i for i in self.items[giver] if i not in given] + ([] if back is None else [back])
        self.items[taker] = [i for i in self.items[taker] if i != back] + list(given)
        self.gaps[giver] += gained
        self.gaps[taker] -= gained
        return True

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Each document's bin, numbered without holes, and its offset there."""
        bins, offsets = np.zeros(len(self.lengths), np.int64), np.zeros(len(self.lengths), np.int64)
        for number, items in enumerate(filter(None, self.items)):
            at = 0
            for i in items:
                bins[i], offsets[i] = number, at
                at += self.lengths[i]
        return bins, offsets


def pack(pieces: DataFrame, capacity: int = 1024, shard: int = 10_000) -> DataFrame:
    """Place pieces into sequences: adds ``sequence_id`` and ``offset``.

    ``pieces`` has a ``length`` from 1 to ``capacity``.  They are dealt evenly
    into shards of about ``shard`` rows, whatever their keys, and each shard is
    packed by itself; what that costs against one packing of everything is less
    than a sequence per shard.
    """
    pieces = materialise(pieces, "pieces")
    shards = max(1, -(-pieces.count() // shard))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        bins = Bins(rows["length"].tolist(), capacity)
        bins.improve()
        numbers, offsets = bins.places()
        yield rows.assign(sequence_id=numbers + (TaskContext.get().partitionId() << 32), offset=offsets)

    kept = pieces.drop("sequence_id", "offset")
    schema = StructType([*kept.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return kept.repartition(shards).mapInPandas(packed, schema)
