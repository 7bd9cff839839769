"""Group spelling variants: words one letter apart, each led to the most frequent form.

The vocabulary's words set bits in Bloom filters, one per word length.  Every
task generates the one-letter edits of its words as hashes and looks them up
there; only edits that a filter may hold become strings and are joined to the
vocabulary, which removes the filters' false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.text import materialise

#: A word is a longest run of Latin letters, accented ones included.
LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The code points of counted words, ascending.
ALPHABET = np.array([*map(ord, SMALL), *range(0xC0, 0x100)], np.uint32)

#: A word's hash is the sum of its letters' values times powers of BASE, modulo 2**64.
BASE = 0x9E3779B97F4A7C15
UNDO = pow(BASE, -1, 1 << 64)
#: Bits of filter for each word, and how many of them a word sets in its block of 64.
ROOM, SET_BITS = 32, 5
#: Edits looked up at once.
AT_ONCE = 4_000_000


def count_words(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n``: how often each word occurs in the ``text`` of all documents.

    A-Z count as a-z; other letters stay as they are.  Shorter and rarer words
    are left out.  Null and empty texts have no words.
    """
    lower = F.translate("text", CAPITALS, SMALL)
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))
    counted = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= min_count)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _values(letters: np.ndarray) -> np.ndarray:
    return _mixed(letters.astype(np.uint64) + np.uint64(BASE))


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash among ``blocks``, and the bits it sets there."""
    hashes = _mixed(hashes)
    bits = np.zeros_like(hashes)
    for shift in range(0, 6 * SET_BITS, 6):
        bits |= np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
    return ((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32), bits


def _letters(words: list[str]) -> np.ndarray:
    """The code points of words of one length, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _weights(length: int) -> np.ndarray:
    return np.cumprod(np.array([1] + [BASE] * (length - 1), np.uint64))


def _filters(words: DataFrame) -> dict[int, np.ndarray]:
    """Bloom filters of some words by length, built by Spark block by block."""
    counts = words.groupBy(F.length("word").alias("size")).count().collect()
    blocks = {size: max(1, n * ROOM // 64) for size, n in counts}

    def bits_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, found in batch.groupby(batch["word"].str.len())["word"]:
                hashes = (_values(_letters(found.tolist())) * _weights(size)).sum(axis=1, dtype=np.uint64)
                block, bits = _places(hashes, blocks[size])
                yield pd.DataFrame({"size": size, "block": block.astype(np.int64), "bits": bits.view(np.int64)})

    marked = words.select("word").mapInPandas(bits_of, "size int, block bigint, bits bigint")
    told = marked.groupBy("size", "block").agg(F.bit_or("bits").alias("bits")).toPandas()
    filters = {size: np.zeros(n, np.uint64) for size, n in blocks.items()}
    for size, rows in told.groupby("size"):
        filters[size][rows["block"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return filters


def likely_edits(words: list[str], filters: dict[int, np.ndarray]) -> Iterator[tuple[int, str]]:
    """Edits of words of one length that the filters may hold, each with its word's place in the list.

    A letter is dropped, or replaced by a later one of the alphabet.  Of two
    words that are one edit apart, this leads from one to the other.
    """
    letters = _letters(words)
    count, size = letters.shape
    values, weights = _values(letters), _weights(size)
    parts = values * weights
    hashes = parts.sum(axis=1, dtype=np.uint64)

    if size - 1 in filters:
        shorter = filters[size - 1]
        upto = np.cumsum(parts, axis=1, dtype=np.uint64)
        block, bits = _places(upto - parts + (hashes[:, None] - upto) * np.uint64(UNDO), len(shorter))
        repeated = np.zeros(letters.shape, bool)
        repeated[:, 1:] = letters[:, 1:] == letters[:, :-1]
        for at, i in zip(*np.nonzero((shorter[block] & bits == bits) & ~repeated)):
            yield at, words[at][:i] + words[at][i + 1 :]
    if size in filters:
        alike, others = filters[size], _values(ALPHABET)
        step = max(1, AT_ONCE // (count * len(ALPHABET)))
        for start in range(0, size, step):
            now = slice(start, start + step)
            edited = hashes[:, None, None] + (others - values[:, now, None]) * weights[now, None]
            block, bits = _places(edited, len(alike))
            later = ALPHABET > letters[:, now, None]
            for at, i, c in zip(*np.nonzero((alike[block] & bits == bits) & later)):
                yield at, words[at][: start + i] + chr(ALPHABET[c]) + words[at][start + i + 1 :]


def near_words(words: DataFrame, filter_bytes: int = 32 << 20) -> DataFrame:
    """All pairs of words that differ by one inserted, dropped or replaced letter, both ways round.

    Returns ``word, n, near, near_n``.  The broadcast filters take at most
    ``filter_bytes``: a larger vocabulary is looked up slice by slice.
    """
    slices = max(1, -(-words.count() * ROOM // (8 * filter_bytes)))
    found = []
    for part in range(slices):
        own = words.where(F.pmod(F.xxhash64("word"), F.lit(slices)) == part)
        filters = words.sparkSession.sparkContext.broadcast(_filters(own))

        def look_up(batches: Iterator[pd.DataFrame], filters=filters) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for _, same in batch.groupby(batch["word"].str.len()):
                    edits = list(likely_edits(same["word"].tolist(), filters.value))
                    if edits:
                        at, near = zip(*edits)
                        yield same.iloc[list(at)].assign(near=near)

        likely = words.select("word", "n").mapInPandas(look_up, "word string, n bigint, near string")
        known = own.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
        found.append(likely.join(known, "near").select("word", "n", "near", "near_n"))
    pairs = materialise(reduce(DataFrame.unionByName, found), "near-words")
    return pairs.unionByName(pairs.select(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")
    ))


def _follow(forms: DataFrame) -> DataFrame:
    """``word, root`` for words with a form: the last word reached from form to form.

    Each step doubles the distance covered, and counts at least double along
    the way, so a handful of steps does for any corpus.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialise(roots.join(further, "root", "left"), "roots")
        if moved.where("next IS NOT NULL").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def group_spellings(words: DataFrame, dominance: int = 2) -> DataFrame:
    """Each of ``words`` (``word, n``, no word twice) with the form that it is probably a variant of.

    ``form`` is the most frequent word one edit away, the first in code-point
    order of equally frequent ones, if it is at least ``dominance`` times as
    frequent; ``root`` is where the forms lead in the end, the word itself
    without a form.  ``n_near`` counts the words one edit away.  Words hold
    the letters of :data:`ALPHABET`.  No words give no rows.
    """
    words = materialise(words.select("word", F.col("n").cast("bigint").alias("n")), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word"))).alias("best")
    around = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    leads = -F.col("best.less") >= dominance * F.col("n")
    told = materialise(words.join(around, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, F.col("best.word")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n"),
    ), "forms")
    rooted = told.join(_follow(told.where("form IS NOT NULL")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
