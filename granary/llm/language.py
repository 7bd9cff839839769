"""Language identification that sums over every way to cut a word into pieces."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from granary.llm.text import fresh_name

LETTERS = re.compile(r"[^\W\d_]+")
#: Probability of a character that is no piece of the vocabulary.
UNKNOWN = 1e-7
#: Word scores that a worker keeps before it starts anew.
REMEMBERED = 200_000
#: Texts whose new words are scored together, and letters (with padding) that are worked on at once.
TEXTS, LETTERS_AT_ONCE = 256, 1 << 16
#: Multiplier of the hash by which substrings are looked up among the pieces.
HASH = 0x9E3779B97F4A7C15
UNDETERMINED = "und"


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case; fractions, raised digits and the like, which ``\\w`` matches too, part them."""
    words = LETTERS.findall((text or "").lower())
    if "".join(words).isalpha():
        return words
    return [run for word in words for run in "".join(c if c.isalpha() else " " for c in word).split()]


def public_pieces(path: str, longest: int = 6) -> list[str]:
    """The letter pieces of a public SentencePiece vocabulary, in lower case, ``^`` marking a word's start."""
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_file=path)
    pieces = {vocabulary.id_to_piece(i).lower().replace("▁", "^") for i in range(vocabulary.get_piece_size())}
    return sorted(p for p in pieces if len(p) <= longest and re.fullmatch(r"\^?[^\W\d_]*", p) and p)


@dataclass
class PieceModel:
    """For each piece its probability in every language, in the order of ``languages``."""

    languages: list[str]
    pieces: dict[str, tuple[float, ...]]
    name: str = ""
    longest: int = field(init=False)

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.pieces), default=1)

    def forward(self, word: str) -> tuple[list[tuple[float, ...]], list[tuple[int, int, tuple[float, ...]]], np.ndarray]:
        """Probability mass that reaches each position, the pieces used, and the logarithm of the scaling.

        The mass at a position is the sum, over all pieces that end there, of the
        mass at the piece's start times its probability.  It is scaled up
        before it gets too small for long words.
        """
        text, pieces, longest = "^" + word, self.pieces, self.longest
        none = (0.0,) * len(self.languages)
        unknown = (UNKNOWN,) * len(self.languages)
        mass, used, scale = [(1.0,) * len(self.languages)], [], np.zeros(len(self.languages))
        for end in range(1, len(text) + 1):
            total = none
            for start in range(max(0, end - longest), end):
                odds = pieces.get(text[start:end]) or (unknown if start == end - 1 else None)
                if odds:
                    total = tuple([t + m * p for t, m, p in zip(total, mass[start], odds)])
                    used.append((start, end, odds))
            mass.append(total)
            if min(total) < 1e-150:
                up = [1 / max(t, 1e-290) for t in total]
                first = max(0, end - longest)
                mass[first:] = [tuple([m * u for m, u in zip(row, up)]) for row in mass[first:]]
                scale -= np.log(up)
        return mass, used, scale

    def expected_pieces(self, word: str) -> Iterator[tuple[str, np.ndarray]]:
        """How often each piece is expected in a word, in each language."""
        mass, used, _ = self.forward(word)
        text, after = "^" + word, np.zeros((len(mass), len(self.languages)))
        after[-1] = 1
        for start, end, odds in reversed(used):
            after[start] += after[end] * odds
        whole = np.maximum(mass[-1], 1e-300)
        for start, end, odds in used:
            yield text[start:end], np.array(mass[start]) * odds * after[end] / whole


class WordScores(dict):
    """Numbers given to words in the order met; ``table`` has each one's log-probability in every language."""

    def __init__(self, model: PieceModel) -> None:
        super().__init__()
        self.model, self.new = model, []
        self.table = np.zeros((0, len(model.languages)))
        hashes = [0] * len(model.pieces)
        for i, piece in enumerate(model.pieces):
            for letter in piece:
                hashes[i] = (hashes[i] * HASH + ord(letter)) % (1 << 64)
        self.known = pd.Index(np.array(hashes, dtype=np.uint64))
        # The last two rows stand for a single unknown character and for a longer string that is no piece.
        rest = [(UNKNOWN,) * len(model.languages), (0.0,) * len(model.languages)]
        self.odds = np.array([*model.pieces.values(), *rest])

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        at = self[word] = len(self)
        return at

    def score_new(self) -> None:
        """Work out the words met since the last call, those of similar length together."""
        order = sorted(range(len(self.new)), key=lambda i: len(self.new[i]), reverse=True)
        added, at = np.zeros((len(order), self.table.shape[1])), 0
        while at < len(order):
            rows = order[at : at + max(1, LETTERS_AT_ONCE // (len(self.new[order[at]]) + 1))]
            added[rows] = self.log_probabilities([self.new[i] for i in rows])
            at += len(rows)
        self.table = np.concatenate([self.table, added])
        self.new = []

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """Each word's log-probability in every language, over all its segmentations.

        This is the sum of ``PieceModel.forward``, taken for all words at once.
        """
        sizes = np.array([len(w) for w in words]) + 1
        letters = np.array(["^" + w for w in words]).view(np.uint32).reshape(len(words), -1).astype(np.uint64)
        width, hashes, found = letters.shape[1], np.zeros_like(letters), []
        for size in range(1, min(self.model.longest, width) + 1):
            hashes = hashes[:, : width - size + 1] * np.uint64(HASH) + letters[:, size - 1 :]
            piece = self.known.get_indexer(hashes.ravel()).reshape(hashes.shape)
            found.append(np.where(piece < 0, -2 if size == 1 else -1, piece))
        mass = [np.ones((len(words), self.table.shape[1]))]
        scale, out = np.zeros_like(mass[0]), np.zeros_like(mass[0])
        for end in range(1, width + 1):
            total = sum(mass[-size] * self.odds[found[size - 1][:, end - size]] for size in range(1, min(len(found), end) + 1))
            mass = [*mass[1 - len(found) :], total] if len(found) > 1 else [total]
            if end % 16 == 0:
                scale += np.log(total)
                mass = [m / total for m in mass]
            done = sizes == end
            out[done] = np.log(mass[-1][done]) + scale[done]
        return out


#: The scores of the model that this worker used last, kept from task to task.
_last: dict[str, WordScores] = {}


def _scores(model: PieceModel) -> WordScores:
    known = _last.get(model.name)
    if known is None or len(known) > REMEMBERED:
        _last.clear()
        known = _last[model.name] = WordScores(model)
    return known


def fit(docs: DataFrame, vocabulary: str, per_language: int = 200, longest_word: int = 40, rounds: int = 3) -> PieceModel:
    """Learn each language's piece probabilities from documents with a known ``lang``.

    Reads at most ``per_language`` documents of each language, chosen by a hash
    of their text.  Expectation maximisation runs over their distinct words,
    which Spark counts and spreads; only sums per piece, bounded by the fixed
    vocabulary, come back.  Words over ``longest_word`` letters are no evidence.
    Probabilities are mixed with a little of the pooled ones.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    sample = (
        docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
        .withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= per_language)
    )
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    words = sample.select("lang", word.alias("word")).where(F.length("word") <= longest_word).groupBy("lang", "word").count().persist()
    try:
        languages = [r.lang for r in words.select("lang").distinct().orderBy("lang").collect()]
        pieces = public_pieces(vocabulary)
        flat = (1 / max(1, len(pieces)),) * len(languages)
        model = PieceModel(languages, dict.fromkeys(pieces, flat))
        for _ in range(rounds if languages else 0):
            model = _refit(words, model)
        model.name = str(hash(tuple(sorted(model.pieces.items()))))
        return model
    finally:
        words.unpersist()


def _refit(words: DataFrame, model: PieceModel) -> PieceModel:
    place = {lang: i for i, lang in enumerate(model.languages)}

    def expected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            sums: dict[tuple[str, str], float] = {}
            for lang, word, count in part.itertuples(index=False):
                for piece, n in model.expected_pieces(word):
                    if piece in model.pieces:
                        sums[lang, piece] = sums.get((lang, piece), 0.0) + count * float(n[place[lang]])
            yield pd.DataFrame([(*k, v) for k, v in sums.items()], columns=["lang", "piece", "n"])

    found = words.mapInPandas(expected, "lang string, piece string, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((len(model.pieces), len(place)))
    row = {p: i for i, p in enumerate(model.pieces)}
    counts[found.piece.map(row).to_numpy(int), found.lang.map(place).to_numpy(int)] = found.n
    own = counts / np.maximum(counts.sum(0), 1e-12)
    pooled = (counts.sum(1, keepdims=True) + 0.01) / (counts.sum() + 0.01 * len(counts))
    mixed = 0.98 * own + 0.02 * pooled
    return PieceModel(model.languages, dict(zip(model.pieces, map(tuple, mixed.tolist()))))


def identify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, the probability of that language among those learned.

    Every word of the whole text counts.  A text that is null or has no letter
    is ``und`` with score 0, and so is every text if no language was learned.
    Columns of ``docs`` with the names of the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        langs, chances = [], []
        for at in range(0, len(texts), TEXTS):
            scores = _scores(shared.value)
            names = scores.model.languages
            numbers = []
            for text in texts[at : at + TEXTS]:
                words = words_of(text.as_py()) if names else []
                numbers.append(np.fromiter(map(scores.__getitem__, words), dtype=np.int64, count=len(words)))
            scores.score_new()
            for words in numbers:
                total = scores.table[words].sum(0)
                best = int(total.argmax()) if len(words) else None
                langs.append(UNDETERMINED if best is None else names[best])
                chances.append(0.0 if best is None else float(1 / np.exp(total - total[best]).sum()))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(chances, pa.float64())], ["lang", "score"])

    told = fresh_name(docs, "_predicted")
    return docs.withColumn(told, predicted("text")).select(
        *[c for c in docs.columns if c not in ("lang_pred", "lang_score")],
        F.col(told)["lang"].alias("lang_pred"), F.col(told)["score"].alias("lang_score"),
    )
