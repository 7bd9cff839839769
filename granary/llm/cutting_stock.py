"""Pack documents into sequences with little padding, planned as a cutting-stock problem.

How many documents there are of each length is all the plan needs.  A linear
program over patterns (lengths that fit one sequence) says how often to use
each; a knapsack over the lengths finds the patterns worth adding.  Documents,
ranked within their length, then take the places that the rounded patterns
give to that length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from granary.functions.columns import rank_within
from granary.llm.packing import pieces_of
from granary.llm.text import materialise
from granary.llm.vocabulary import FieldIds, remembered

#: A column of the program: how many places of each length it gives (or takes, if negative).
Column = dict[int, int]
TINY = 1e-9


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 1024) -> DataFrame:
    """One row per piece: the columns of ``docs`` but ``text``, then ``start, length, ids_crc32, doc_tokens``.

    Each document ends with ``end_id``; null texts count as empty.  Only
    documents of more than ``capacity`` tokens are cut, and only their first
    piece is shorter than that.
    """

    told = ("start", "length", "ids_crc32", "doc_tokens")

    @pandas_udf(f"array<struct<{', '.join(f'{name}: bigint' for name in told)}>>")
    def cut(texts: pd.Series) -> pd.Series:
        fields = remembered(FieldIds, tokenizer)
        cuts = (pieces_of(text, fields, end_id, capacity) for text in texts)
        return pd.Series([[dict(zip(told, (*piece[1:], sum(pieces[-1][1:3])))) for piece in pieces] for pieces in cuts])

    others = [c for c in docs.columns if c not in ("text", *told)]
    return docs.select(F.struct(*others).alias("doc"), F.explode(cut("text")).alias("piece")).select("doc.*", "piece.*")


class Program:
    """The least number of sequences whose places hold all lengths, fractions of patterns allowed.

    A place may hold a shorter piece than it is made for, which is a column of
    its own here: it keeps the prices of neighbouring lengths in order, and
    the search short.
    """

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.sizes = np.array(sorted(counts))
        self.capacity = capacity
        self.row = {int(size): i for i, size in enumerate(self.sizes)}
        fits = capacity // self.sizes
        self.columns: list[Column] = [{int(s): int(n)} for s, n in zip(self.sizes, fits)]
        self.costs = np.ones(len(self.sizes))
        self.inverse = np.diag(1.0 / fits)
        self.amounts = np.array([counts[int(s)] for s in self.sizes]) / fits
        self.least = sum(s * n for s, n in counts.items()) / capacity
        self.prices = self.costs @ self.inverse

    def _enter(self, column: Column, cost: float) -> bool:
        """Bring a column into the solution if that saves anything."""
        rows = [self.row[s] for s in column]
        places = np.array(list(column.values()), float)
        if self.prices[rows] @ places - cost <= TINY:
            return False
        change = self.inverse[:, rows] @ places
        steps = np.full(len(change), np.inf)
        np.divide(self.amounts, change, out=steps, where=change > TINY)
        out = int(steps.argmin())
        if steps[out] == np.inf:
            return False
        self.amounts = np.maximum(self.amounts - steps[out] * change, 0)
        self.amounts[out] = steps[out]
        self.prices = self.prices + (cost - self.costs @ change) * self.inverse[out] / change[out]
        entering = self.inverse[out] / change[out]
        moved = np.nonzero(np.abs(change) > TINY)[0]
        self.inverse[moved] -= np.outer(change[moved], entering)
        self.inverse[out], self.columns[out], self.costs[out] = entering, column, cost
        return True

    def _use_for_shorter(self) -> None:
        """Let places hold shorter pieces, or none, wherever prices ask for it."""
        drops = self.prices[:-1] - self.prices[1:]
        for i in np.argsort(-drops)[:40]:
            self._enter({int(self.sizes[i]): 1, int(self.sizes[i + 1]): -1}, 0)
        self._enter({int(self.sizes[self.prices.argmin()]): -1}, 0)

    def _best_patterns(self, at_most: int = 30) -> list[Column]:
        """Patterns worth more than a sequence at the present prices, by a knapsack over all lengths."""
        worth = np.full(self.capacity + 1, -np.inf)
        worth[self.sizes] = prices = np.maximum(self.prices, 0)
        best, last = np.zeros(self.capacity + 1), np.zeros(self.capacity + 1, int)
        for room in range(1, self.capacity + 1):
            with_each = worth[1 : room + 1] + best[room - 1 :: -1][:room]
            size = int(with_each.argmax()) + 1
            best[room], last[room] = max((with_each[size - 1], size), (best[room - 1], 0))
        found = []
        values = prices + best[self.capacity - self.sizes]
        for i in np.argsort(-values)[:at_most]:
            if values[i] <= 1 + 1e-7:
                break
            pattern, room = {int(self.sizes[i]): 1}, self.capacity - int(self.sizes[i])
            while room:
                size = int(last[room])
                if size:
                    pattern[size] = pattern.get(size, 0) + 1
                room -= size or 1
            found.append(pattern)
        return found

    def solve(self, tolerance: float, most_rounds: int = 2_000) -> list[tuple[float, Column]]:
        """How often to use each pattern, most used first; at most ``tolerance`` above the least possible."""
        for _ in range(most_rounds):
            self.prices = self.costs @ self.inverse
            self._use_for_shorter()
            if self.costs @ self.amounts <= self.least * (1 + tolerance):
                break
            if not any([self._enter(pattern, 1) for pattern in self._best_patterns()]):
                break
        used = [(float(n), column) for n, column, cost in zip(self.amounts, self.columns, self.costs) if cost and n > TINY]
        return sorted(used, key=lambda x: -x[0])


def plan(counts: dict[int, int], capacity: int, tolerance: float = 0.001) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts`` pieces of each size, as runs of pieces of one size.

    A run ``(size, first, last, sequence, slot)`` puts the pieces ranked
    ``first`` to ``last`` within their size into that slot of one sequence
    each, from ``sequence`` on.  Patterns used at least half a time are rounded
    and filled; what is left is planned again, until nothing is.
    """
    left = {size: n for size, n in counts.items() if n}
    given = dict.fromkeys(left, 0)
    runs, sequence = [], 0

    def take(pattern: Column, times: int) -> None:
        nonlocal sequence
        slot = 0
        for size, places in pattern.items():
            for _ in range(places):
                runs.append((size, given[size] + 1, given[size] + times, sequence, slot))
                given[size] += times
                left[size] -= times
                slot += 1
        sequence += times

    while left:
        taken = False
        for amount, pattern in Program(left, capacity).solve(tolerance):
            wanted = int(amount + 0.5) or int(not taken)
            times = min(wanted, *(left[size] // places for size, places in pattern.items()))
            if times:
                take(pattern, times)
                taken = True
        if not taken:  # no pattern fits what is left: its largest piece takes a sequence with what fits beside it
            pattern, room = {}, capacity
            for size in sorted(left, reverse=True):
                places = min(left[size], room // size)
                if places:
                    pattern[size] = places
                    room -= places * size
            take(pattern, 1)
        left = {size: n for size, n in left.items() if n}
    return runs


def pack_by_patterns(pieces: DataFrame, capacity: int = 1024, step: int = 4) -> DataFrame:
    """Place pieces into sequences: adds ``sequence_id`` and ``offset``.

    ``pieces`` has a ``length`` from 1 to ``capacity`` and may have any other
    columns.  Lengths are planned in steps of ``step`` tokens, so a piece
    leaves less than ``step`` tokens unused.  The plan is made from one count
    per step, whatever the number of pieces, and pieces find their places by
    their ranks, so no length is gathered in one task.  Repeated rows are
    pieces of their own; an empty table gives an empty one.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    size = F.ceil(F.col("length") / step).cast("int")
    told = F.struct(*kept).alias("row"), F.col("length").cast("bigint").alias("tokens"), size.alias("size")
    stored = materialise(pieces.select(*told, F.monotonically_increasing_id().alias("at")), "pieces")
    full = F.col("tokens") == capacity
    counts = dict(stored.where(~full).groupBy("size").count().collect())
    runs = plan(counts, capacity // step)
    spark = pieces.sparkSession
    places = spark.createDataFrame(runs, "size int, first bigint, last bigint, sequence bigint, slot int")

    ranked = rank_within(stored.where(~full), ["size"], ["at"])
    placed = ranked.join(F.broadcast(places), "size").where("rank BETWEEN first AND last").select(
        "row", "tokens", (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "slot"
    )
    before = F.sum("tokens").over(Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    packed = placed.select("row", "sequence_id", F.coalesce(before, F.lit(0)).alias("offset"))
    alone = stored.where(full).select("row", (-1 - F.col("at")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    return packed.unionByName(alone).select("row.*", "sequence_id", "offset")
