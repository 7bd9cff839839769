"""Toxicity from the nearest labelled examples."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from granary.llm.text import fresh_name

TOKEN = re.compile(r"\w+")
#: Examples that a word's link with the label is drawn towards none by.
PRIOR = 5
#: What a word weighs that has no link with the label.
LEAST = 0.05
#: Examples whose highest weights are kept together.
BLOCK = 128
#: A word is frequent from one in so many examples.
FREQUENT = 16


def term_counts(text: str | None) -> Counter:
    """The words of a text in lower case."""
    return Counter(TOKEN.findall((text or "").lower()))


def _spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all half-open spans, one span after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass(frozen=True)
class Examples:
    """Labelled examples as a block-max inverted index, and how their votes become a score.

    ``value[t]`` is what word ``t`` weighs in a text.  Rare words have postings:
    those of word ``t`` stand from ``heads[t]`` on in ``example`` and ``weight``.
    Frequent words have numbers of their own (``frequent[t]``, else -1):
    ``rows[b, f]`` holds the weights of word ``f`` in the examples of block
    ``b``, and ``peaks[f, b]`` the highest of them.
    """

    terms: dict[str, int]
    value: np.ndarray
    unknown: float
    heads: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    frequent: np.ndarray
    rows: np.ndarray
    peaks: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    curve: np.ndarray

    def vector(self, counts: Counter) -> tuple[np.ndarray, np.ndarray]:
        """Known words of a text with their weights, at length one over all of its words."""
        at = np.fromiter((self.terms.get(t, -1) for t in counts), int, len(counts))
        times = np.fromiter(counts.values(), float, len(counts))
        known = at >= 0
        weights = times * np.where(known, self.value[at], self.unknown) if len(self.value) else times
        return at[known], weights[known] / np.sqrt(max(weights @ weights, 1e-12))

    def nearest(self, at: np.ndarray, weights: np.ndarray, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Positions and exact cosines of the nearest examples that share a word, leaving out ``but``.

        The rare words of a text are looked up in all examples.  With the peaks
        of its frequent words they bound the cosines of each block.  The most
        promising blocks are finished first; of the others, only those that can
        still hold a nearer example.
        """
        if not len(at) or not len(self.ids):
            return np.empty(0, int), np.empty(0)
        begin, end = self.heads[at], self.heads[at + 1]
        postings = _spans(begin, end)
        added = np.repeat(weights, end - begin) * self.weight[postings]
        cosines = np.bincount(self.example[postings], added, self.rows.shape[0] * BLOCK).astype(float).reshape(-1, BLOCK)
        frequent = self.frequent[at]
        factor, frequent = weights[frequent >= 0], frequent[frequent >= 0]
        bounds = cosines.max(axis=1) + factor @ self.peaks[frequent]
        done, worst = np.zeros(len(bounds), bool), 0.0
        for count, block in enumerate(np.argsort(-bounds, kind="stable")):
            if bounds[block] < worst:
                break
            cosines[block] += factor @ self.rows[block][frequent]
            done[block] = True
            if count % 4 == 0:
                finished = cosines[done].ravel()
                if len(finished) > self.neighbours + 1:
                    # One more than wanted, as ``but`` may be among them.
                    worst = np.partition(finished, -self.neighbours - 1)[-self.neighbours - 1]
        cosines[~done] = 0
        cosines = cosines.ravel()
        if but >= 0:
            cosines[but] = 0
        near = np.flatnonzero(cosines >= max(worst, 1e-12))
        found = near[np.argsort(-cosines[near], kind="stable")[: self.neighbours]]
        return found, cosines[found]

    def score(self, found: np.ndarray, cosines: np.ndarray) -> float:
        return float(_curve(_votes(self.toxic[found], cosines), self.curve))


def _votes(toxic: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    return np.array([1.0, cosines[toxic == 1].sum(), cosines[toxic == 0].sum()])


def _curve(votes: np.ndarray, curve: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(votes @ curve, -30, 30)))


def _calibrate(votes: np.ndarray, toxic: np.ndarray, weight: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Logistic regression of the label on an example's votes, weighted to the share of its class."""
    curve = np.zeros(votes.shape[1])
    for _ in range(50):
        p = _curve(votes, curve)
        slope = votes.T @ (weight * (p - toxic)) + ridge * curve
        bend = (votes * (weight * p * (1 - p))[:, None]).T @ votes + ridge * np.eye(len(curve))
        step = np.linalg.solve(bend, slope)
        curve -= step * min(1, 5 / max(np.abs(step).max(), 1e-12))
    return curve


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1000, neighbours: int = 15) -> Examples:
    """Index a bounded sample of labelled documents.

    At most ``per_class`` documents of each label are examples, chosen by a hash
    of their id; their whole texts are indexed.  A word weighs as often as it
    occurs, times its inverse frequency among all of ``docs``, times its link
    with the label among the examples, so that the many words that tell nothing
    don't drown the few that do; none weighs nothing.  The votes that examples
    get from each other set the curve from votes to a probability.

    Null labels are left out; of conflicting ones toxic holds.  Copies count
    once; of several texts with one id the first in order does.  Without
    examples of both labels every score is the share of toxic labels.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    # Only ids with a low hash can be among the first, so no task sorts all labels of a class.
    enough = {y: min(1.0, (2 * per_class + 100) / max(1, sizes.get(y, 0))) for y in (0, 1)}
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    low = known.where(place <= F.when(F.col("toxic") == 1, enough[1]).otherwise(enough[0]))
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = low.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_class).drop("place")
    texts = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
        .groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )

    @pandas_udf("struct<words:array<string>,times:array<int>>")
    def counted(batch: pd.Series) -> pd.DataFrame:
        counts = [term_counts(text) for text in batch]
        return pd.DataFrame({"words": [list(c) for c in counts], "times": [list(c.values()) for c in counts]})

    examples = texts.select("doc_id", "toxic", counted("text").alias("n")).select("doc_id", "toxic", "n.*").toPandas()
    examples = examples.sort_values(["toxic", "doc_id"]).reset_index(drop=True)
    terms = {t: i for i, t in enumerate(sorted({t for words in examples.words for t in words}))}
    total, frequency = _document_frequencies(docs, terms)
    return _index(examples, terms, total, frequency, sizes, neighbours)


def _document_frequencies(docs: DataFrame, terms: dict[str, int]) -> tuple[int, np.ndarray]:
    """The number of documents, and of those that hold each term."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The last place counts the documents themselves.
        place = shared.value
        held = np.zeros(len(place) + 1, np.int64)
        for batch in batches:
            held[-1] += len(batch)
            for text in batch.text:
                held[[place[t] for t in set(TOKEN.findall((text or "").lower())) if t in place]] += 1
        at = np.flatnonzero(held)
        yield pd.DataFrame({"term": at, "n": held[at]})

    found = docs.select("text").mapInPandas(tally, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(len(terms) + 1, np.int64)
    frequency[found.term.to_numpy(int)] = found.n
    return int(frequency[-1]), frequency[:-1]


def _index(
    examples: pd.DataFrame, terms: dict[str, int], total: int, frequency: np.ndarray, sizes: dict[int, int], neighbours: int
) -> Examples:
    toxic = examples.toxic.to_numpy(int)
    n, n1 = len(toxic), int(toxic.sum())
    lengths = examples.words.map(len).to_numpy(int)
    row = np.repeat(np.arange(n), lengths)
    term = np.array([terms[t] for words in examples.words for t in words], int)
    times = np.concatenate([np.empty(0), *examples.times])

    share = min(max(n1 / max(1, n), 1e-6), 1 - 1e-6)
    with_term = np.bincount(term, minlength=len(terms))
    rate = (np.bincount(term, toxic[row], len(terms)) + PRIOR * share) / (with_term + PRIOR)
    link = LEAST + np.abs(rate - share) / np.sqrt(share * (1 - share))
    value = (np.log((1 + total) / (1 + frequency)) + 1) * link
    weight = times * value[term]
    weight /= np.sqrt(np.bincount(row, weight**2, n))[row]

    # Examples with the same strongest and most common words share a block, which keeps the peaks low.
    strongest, commonest = np.full(n, -1), np.full(n, -1)
    for best, measure in ((strongest, weight * (with_term[term] >= 3)), (commonest, with_term[term])):
        by_measure = np.argsort(measure, kind="stable")
        best[row[by_measure]] = term[by_measure]
    order = np.lexsort((strongest, commonest, toxic))
    moved = np.empty(n, int)
    moved[order] = np.arange(n)
    row, toxic, ids = moved[row], toxic[order], examples.doc_id.to_numpy(int)[order]

    often = with_term * FREQUENT > n
    frequent = np.where(often, np.cumsum(often) - 1, -1)
    rows = np.zeros((-(-n // BLOCK), int(often.sum()), BLOCK))
    common = often[term]
    rows[row[common] // BLOCK, frequent[term[common]], row[common] % BLOCK] = weight[common]
    by_term = np.flatnonzero(~common)[np.argsort(term[~common], kind="stable")]
    index = Examples(
        terms, value, (np.log((1 + total) / 2) + 1) * LEAST, np.searchsorted(term[by_term], np.arange(len(terms) + 1)),
        row[by_term], weight[by_term], frequent, rows, rows.max(axis=2, initial=0).T.copy(), ids, toxic, neighbours, np.zeros(3),
    )

    labelled = max(1, sum(sizes.values()))
    if not 0 < n1 < n:
        odds = (sizes.get(1, 0) / labelled + 1e-6) / (sizes.get(0, 0) / labelled + 1e-6)
        index.curve[0] = np.log(odds)
        return index
    votes = np.zeros((n, 3))
    by_row = np.argsort(row, kind="stable")
    ends = np.searchsorted(row[by_row], np.arange(n + 1))
    for i in range(n):
        own = by_row[ends[i] : ends[i + 1]]
        found, cosines = index.nearest(term[own], weight[own], but=i)
        votes[i] = _votes(toxic[found], cosines)
    balance = np.where(toxic == 1, sizes[1] / n1, sizes[0] / (n - n1)) * n / labelled
    index.curve[:] = _calibrate(votes, toxic, balance)
    return index


def score_toxicity(docs: DataFrame, examples: Examples) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``evidence``, the nearest examples with their cosines and labels.

    Whole texts are read.  A word in no example weighs as one found in a single
    document that has no link with the label.  A null or empty text, or one
    without a known word, has no neighbours and gets the score that goes with no
    votes.  Columns of ``docs`` with the names of the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(examples)

    @pandas_udf("score double, evidence array<struct<doc_id:bigint,cosine:double,toxic:int>>")
    def judged(texts: pd.Series) -> pd.DataFrame:
        index, rows = shared.value, []
        for text in texts:
            found, cosines = index.nearest(*index.vector(term_counts(text)))
            evidence = [
                {"doc_id": int(index.ids[i]), "cosine": float(c), "toxic": int(index.toxic[i])}
                for i, c in zip(found, cosines)
            ]
            rows.append((index.score(found, cosines), evidence))
        return pd.DataFrame(rows, columns=["score", "evidence"])

    result = fresh_name(docs, "judged")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("toxicity", "evidence")]
    return docs.withColumn(result, judged("text")).select(
        *kept, F.col(result)["score"].alias("toxicity"), F.col(result)["evidence"].alias("evidence")
    )
