"""Conversation tries, spelling variants and packing by patterns, against brute force on rows built here."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from granary.llm import conversation_trie, cutting_stock, packing, queries, spellings

TURN = "conv_id bigint, turn int, role string, text string, path string"


def _trie_by_hand(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
            sum(not children[n] for n in below), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("shard_turns", [7, 10_000])
def test_trie_against_brute_force(spark, shard_turns):
    rng = random.Random(3)
    # made-up turns; half of the conversations are copies of one, and their ids are dealt at random
    ids = rng.sample(range(10_000), 60)
    talks = {c: tuple((rng.choice("ua"), rng.choice(["", "é", "hello"])) for _ in range(rng.randint(1, 5))) for c in ids}
    talks |= {c: (("u", "hi"), ("a", "hello"), ("u", "bye")) for c in ids[::2]}
    rows = [(c, n, role or None, text or None, "x") for c, turns in talks.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    gathered = conversation_trie.gather_turns(spark.createDataFrame([*rows, (None, 1, "u", "lost", "x")], TURN))
    got = [tuple(r) for r in conversation_trie.build_trie(gathered, shard_turns).collect()]
    assert len(got) == len(set(got)) and set(got) == _trie_by_hand(talks)


def test_trie_of_odd_conversations(spark):
    # a null turn comes first, a repeated row is a turn, and a conversation may have none
    rows = [(1, 2, "u", "b", ""), (1, None, "u", "a", ""), (2, 1, "u", "a", ""), (2, 1, "u", "a", "")]
    gathered = conversation_trie.gather_turns(spark.createDataFrame(rows, TURN))
    empty = gathered.limit(1).selectExpr("9L AS conv_id", "slice(turns, 1, 0) AS turns")
    got = {tuple(r) for r in conversation_trie.build_trie(gathered.unionByName(empty)).collect()}
    assert got == _trie_by_hand({1: (("u", "a"), ("u", "b")), 2: (("u", "a"), ("u", "a")), 9: ()})
    assert conversation_trie.build_trie(gathered.limit(0)).isEmpty()


def _forms_by_hand(counts):
    letters = [chr(c) for c in spellings.ALPHABET]

    def edits(w):
        for i in range(len(w) + 1):
            yield from (w[:i] + c + w[i:] for c in letters)
            yield from (w[:i] + c + w[i + 1 :] for c in [*letters, ""] if i < len(w))

    near = {w: {e for e in edits(w) if e in counts and e != w} for w in counts}
    best = {w: min(near[w], key=lambda e: (-counts[e], e)) for w in counts if near[w]}
    form = {w: e for w, e in best.items() if counts[e] >= 2 * counts[w]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


@pytest.mark.parametrize("filter_bytes", [32 << 20, 200])
def test_spellings_against_brute_force(spark, filter_bytes, monkeypatch):
    rng = random.Random(5)
    words = ["".join(rng.choice("abé") for _ in range(rng.choice([5, 6, 7, 8]))) for _ in range(300)]
    counts = {w: 3 * 2 ** rng.randint(0, 6) for w in [*words, "x" * 3000, "x" * 2999, "straße", "strasse", "strase"]}
    table = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    near = spellings.near_words
    monkeypatch.setattr(spellings, "near_words", lambda found: near(found, filter_bytes))
    assert {tuple(r) for r in spellings.group_spellings(table).collect()} == _forms_by_hand(counts)


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Hello hello-HELLO", None, "", "ÀÉÎÕÜ àéîõü " * 3, "hell hell hell", "word1word1word1 " + "spare " * 20_000]
    counted = spellings.count_words(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {(r.word, r.n) for r in counted.collect()} == {("hello", 3), ("ÀÉÎÕÜ", 3), ("àéîõü", 3), ("spare", 20_000)}
    assert spellings.group_spellings(counted.limit(0)).isEmpty()


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packing_by_patterns_round_trip(spark, tokenizer, tmp_path_factory):
    rng = random.Random(7)
    # half of the texts are copies of one; row and size are names the operator uses itself
    texts = [" ".join(rng.choice(["tree", "house", "über", "\n"]) for _ in range(rng.randint(0, 900))) for _ in range(120)]
    texts += [None, "", "word " * 5000, *["the same text " * 90] * 120]
    root = str(tmp_path_factory.mktemp("docs"))
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{root}/documents.parquet")
    encoded = Tokenizer.from_file(tokenizer).encode_batch([t or "" for t in texts], add_special_tokens=False)
    ids = [np.array([*e.ids, 0], "<u4") for e in encoded]
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in queries.documents_packed_by_patterns(spark, root).collect():
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) and r.doc_tokens == len(ids[r.doc_id])
    for pieces, key, totals in ((documents, "start", dict(enumerate(map(len, ids)))), (sequences, "offset", {})):
        for name, rows in pieces.items():
            at = 0
            for r in sorted(rows, key=lambda r: r[key]):
                assert r[key] == at
                at += r.length
            assert at == totals.get(name, at) and (pieces is documents or at <= 1024)
    lengths = [r.length for pieces in documents.values() for r in pieces]
    assert len(documents) == len(texts) and len(sequences) <= len(packing.Bins(lengths, 1024).items)


def test_packing_keeps_other_columns_and_takes_no_rows(spark):
    rows = spark.createDataFrame([(1, "a", 1024), (2, "b", 1000), (2, "b", 1000), (3, None, 24)], "size int, rank string, length bigint")
    got = cutting_stock.pack_by_patterns(rows).collect()
    assert Counter((r.size, r["rank"], r.length) for r in got) == Counter({(1, "a", 1024): 1, (2, "b", 1000): 2, (3, None, 24): 1})
    assert len({r.sequence_id for r in got}) == 3
    assert cutting_stock.pack_by_patterns(rows.limit(0)).isEmpty()


def test_plan_uses_every_piece_once_and_nearly_fills_sequences():
    rng = np.random.default_rng(1)
    counts = dict(Counter(rng.integers(1, 257, 3000).tolist()))
    runs = cutting_stock.plan(counts, 256)
    fills, places = Counter(), Counter()
    for size, first, last, sequence, slot in runs:
        for rank in range(first, last + 1):
            places[size, rank] += 1
            fills[sequence + rank - first] += size
    assert places == Counter({(size, rank): 1 for size, n in counts.items() for rank in range(1, n + 1)})
    assert max(fills.values()) <= 256
    assert len(fills) <= 1.01 * sum(size * n for size, n in counts.items()) / 256 + 1
