"""The text operators on small rows made up for these tests, against plain brute force."""

import itertools
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from granary.llm import embeddings, hosts, language, lines, mixing, packing, pages, simhash, tokens, toxicity
from granary.llm.components import connected_components
from granary.llm.embeddings import link_vectors
from granary.llm.text import materialise
from granary.llm.vocabulary import FieldCounts, load_encoding

SCHEMA = "doc_id bigint, text string, source string, lang string, fp string, component string"
WORDS = "the cat sat on a mat while rain fell over old stone roofs and nobody came".split()
# Made-up texts, odd ones included: null, empty, blank, repeated rows, ties, very long, null ids and sources.
LONG = " ".join(f"{w}{i}" for i in range(3000) for w in WORDS[:4])
TEXTS = [None, "", " \n\t ", "one", "a b c d e a b c d e x", " ".join(WORDS), " ".join(WORDS), " ".join(WORDS[::-1]), LONG, LONG + " end", "x\ny\nx\n# $ | y"]


@pytest.fixture()
def docs(spark):
    rows = [(i, t, None if i == 3 else f"s{i % 3}", "en", "x", "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, "one", None, None, None, None)], SCHEMA)


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_components_of_paths_loops_and_nothing(spark):
    edges = [(i, i + 1) for i in range(40)] + [(7, 7), (90, 80), (85, 90), (80, 90), (100, 100)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(41)} | {80: 80, 85: 80, 90: 80}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [" ".join(words[i : i + 3]).lower() for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs):
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    for row in got:
        if row.doc_id is not None:
            assert int(row.fingerprint, 16) == plain_fingerprint(TEXTS[row.doc_id])
    groups = {r.doc_id: r.component_id for r in got if r.doc_id is not None}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(TEXTS)}
    assert groups[2] == 0 and groups[6] == 5 and groups[9] == (8 if (prints[8] ^ prints[9]).bit_count() <= 2 else 9)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    texts = [" ".join(WORDS), " ".join(WORDS[::-1]), "entirely other words stand in this one"]
    rows = [(i, t) for t in texts for i in (None, None, 7)] + [(3, texts[0])]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(texts[0], 3), (texts[1], 7), (texts[2], 7)])
    nameless = spark.createDataFrame([(None, t) for t in texts * 2], "doc_id bigint, text string")
    assert sorted(r.text for r in simhash.keep_one_of_each(nameless).collect()) == sorted(texts)


def test_close_fingerprints_connect_crowded_values(spark):
    rng = np.random.default_rng(3)
    centre = 0x0123456789ABCDEF
    values = {centre} | {centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 40, (60, 2))}
    values |= {int(v) for v in rng.integers(0, 1 << 62, 40)}
    edges = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in values], "fp bigint"))
    got = {r.node: r.component for r in connected_components(edges).collect()}
    least = {v: v for v in values}
    for _ in values:
        for a, b in itertools.combinations(values, 2):
            if (a ^ b).bit_count() <= 2:
                least[a] = least[b] = min(least[a], least[b])
    assert {v: got.get(v, v) for v in values} == least


def test_toxicity_finds_the_exact_nearest(spark):
    insults = ["grumbler", "nitwit", "dolt"]  # stand-ins for abuse, made up for the test
    rng = np.random.default_rng(1)
    rows = [(i, " ".join([*rng.choice(WORDS, 12), *(insults[:2] if i % 4 == 0 else [])]), i % 4 == 0) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None), (1001, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows if i % 5] + [(7, None)], "doc_id bigint, toxic int")
    examples = toxicity.fit(docs, labels)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, examples).collect()}
    assert all((got[i].toxicity >= 0.5) == y for i, _, y in rows) and len(got) == 402
    assert got[1000].toxicity == got[1001].toxicity < 0.5 and got[1000].evidence == []
    # Brute force: every word of every text, weighted anew, against every example.
    texts = {i: Counter(t.lower().split()) for i, t, _ in rows}
    held = Counter(w for c in texts.values() for w in c)
    toxic = {i: int(y) for i, t, y in rows if i in set(examples.ids.tolist())}
    share = sum(toxic.values()) / len(toxic)

    def vector(words):
        def link(word):
            labels_with = [y for i, y in toxic.items() if word in texts[i]]
            rate = (sum(labels_with) + toxicity.PRIOR * share) / (len(labels_with) + toxicity.PRIOR)
            return toxicity.LEAST + abs(rate - share) / (share * (1 - share)) ** 0.5
        weights = {w: n * (np.log(403 / (1 + held[w])) + 1) * link(w) for w, n in words.items()}
        length = sum(v * v for v in weights.values()) ** 0.5
        return {w: v / length for w, v in weights.items()}

    vectors = {i: vector(texts[i]) for i in toxic}
    for i in (0, 1, 5, 399):
        own = vector(texts[i])
        every = sorted((sum(v * other.get(w, 0) for w, v in own.items()) for other in vectors.values()), reverse=True)
        assert np.allclose([e.cosine for e in got[i].evidence], every[:15])
    empty = toxicity.fit(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, empty).where("toxicity BETWEEN 0 AND 1").count() == 402
    assert toxicity.score_toxicity(docs.limit(0), toxicity.fit(docs.limit(0), labels)).count() == 0
    crowded = docs.limit(3).selectExpr("*", "1 AS judged", "2 AS toxicity", "3 AS evidence")
    assert toxicity.score_toxicity(crowded, examples).columns == ["doc_id", "text", "judged", "toxicity", "evidence"]


def test_one_insult_does_not_make_a_long_text_toxic(spark):
    rng = np.random.default_rng(4)
    vocabulary = [f"w{i}" for i in range(800)]
    insults = ["grumbler", "nitwit", "dolt"]  # stand-ins for abuse, made up for the test
    rows = [(i, " ".join([*rng.choice(vocabulary, 90), *(insults if i % 5 == 0 else [])]), int(i % 5 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    examples = toxicity.fit(docs, docs.select("doc_id", "toxic"))
    long = " ".join(rng.choice(vocabulary, 3000))
    texts = [(1, long), (2, long + " nitwit"), (3, " ".join(rng.choice(vocabulary, 60)) + " grumbler dolt")]
    got = toxicity.score_toxicity(spark.createDataFrame(texts, "doc_id bigint, text string"), examples).collect()
    assert [r.toxicity >= 0.5 for r in got] == [False, False, True]


def test_forward_sums_all_segmentations():
    pieces = {"^": (0.1,), "^a": (0.2,), "a": (0.3,), "ab": (0.05,), "b": (0.15,), "^ab": (0.02,)}
    model = language.PieceModel(["xx"], pieces)

    def brute(text):
        return 1.0 if not text else sum(pieces[text[:k]][0] * brute(text[k:]) for k in range(1, len(text) + 1) if text[:k] in pieces)

    words = ["a", "ab", "abab", "aabb", "ab" * 9, "b"]
    for word, got in zip(words, language.WordScores(model).log_probabilities(words)):
        assert np.isclose(got[0], np.log(brute("^" + word)))
    many = language.WordScores(model)
    numbers = [many[w] for w in ["ab" * 2000, "zé", "ab", "ab"]]
    many.score_new()
    assert numbers == [0, 1, 2, 2] and np.isfinite(many.table).all()
    assert np.isclose(many.table[1, 0], np.log(0.1 * language.UNKNOWN**2)) and np.isclose(many.table[2, 0], np.log(brute("^ab")))
    assert np.isclose(sum(n[0] * len(p) for p, n in model.expected_pieces("abab")), 5)


def test_language_of_held_out_texts(spark):
    rng = np.random.default_rng(2)
    other = "der hund lief durch den wald und schlief unter einem baum".split()
    rows = [(i, " ".join(rng.choice(other if i % 2 else WORDS, 15)), "de" if i % 2 else "en") for i in range(60)]
    docs = spark.createDataFrame([*rows, (60, None, None), (61, "12 !?", "en")], "doc_id bigint, text string, lang string")
    model = language.fit(docs.where("doc_id < 40"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert got[60].lang_pred == got[61].lang_pred == "und" and got[60].lang_score == 0


def test_boilerplate_lines(spark):
    notice = "all rights reserved by us"
    rows = [(i, f"own words of text {i} here\n{notice}\nshort", f"s{i % 4}") for i in range(8)]
    copies = [(20 + i, "a text that is copied widely\nand its second line too", f"s{i}") for i in range(4)]
    docs = spark.createDataFrame([*rows, *copies, (50, None, None), (51, "", "s1")], "doc_id bigint, text string, source string")
    got = {r.doc_id: r for r in lines.remove_boilerplate(docs).collect()}
    assert all(got[i].text == f"own words of text {i} here\nshort" and got[i].lines_removed == 1 for i in range(8))
    assert all(got[i].text == t for i, t, _ in copies) and got[50].text is None and got[51].text == ""


def test_short_boilerplate_lines(spark):
    # Made-up footers: two words need nine sites, a line without spaces counts by its letters.
    rows = [(i, f"own words of text {i} here\nReserved rights.\n}}\n" + ("版权所有不得转载" if i < 4 else "once more"), f"s{i}") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r.doc_id: r.text for r in lines.remove_boilerplate(docs).collect()}
    assert all(got[i] == f"own words of text {i} here\n}}" for i in range(4))
    assert all(got[i] == f"own words of text {i} here\n}}\nonce more" for i in range(4, 9))


def test_boilerplate_leaves_copies_alike_and_one_of_each_article(spark):
    notice, article = "all rights reserved by us", "the article that many sites carry\nwith its second long line"
    rows = [(i, f"the own words of text {max(i, 3)} are longer\n{notice}", f"s{i}") for i in range(7)]
    rows += [(10 + i, f"{article}\nseen on {i}", f"s{i}") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r.doc_id: r.text for r in lines.remove_boilerplate(docs).collect()}
    assert all(got[i] == f"the own words of text {max(i, 3)} are longer" for i in range(7))
    assert got[10] == rows[7][1] and all(got[10 + i] == f"seen on {i}" for i in range(1, 4))


def test_exact_counts_decide_near_the_threshold(spark):
    rows = [(line, site, site, site) for line in range(1, 9) for site in range(line)]
    got = lines.spread_lines(spark.createDataFrame(rows, "line bigint, site bigint, doc_id bigint, copy bigint"), min_sites=4)
    assert sorted(r.line for r in got.collect()) == [4, 5, 6, 7, 8]


def test_vector_links(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((60, 16))
    x = np.concatenate([base, base[:30] + 0.1 * rng.standard_normal((30, 16)), base[:1].repeat(20, 0)]).astype(np.float32)
    rows = [(i, [float(f) for f in v]) for i, v in enumerate(x)]
    odd = [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, [None, 1.0]), (204, [1.0, 2.0]), (205, [])]
    got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum() and got[109].component_id == 0
    assert all(got[i].n_links == 0 and got[i].component_id == i for i, _ in odd)


def test_equal_vectors_are_searched_once(spark, monkeypatch):
    written = {}
    monkeypatch.setattr(embeddings, "materialise", lambda df, name: written.setdefault(name, materialise(df, name)))
    rows = [(i, [1.0, 0.0, 0.0] if i < 5000 else [0.99, 0.1, 0.0] if i < 5002 else [0.0, 0.0, 1.0]) for i in range(5003)]
    got = link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()
    assert written["cells"].count() == 3
    assert all((r.n_links, r.component_id) == ((5001, 0) if r.vec_id < 5002 else (0, 5002)) for r in got) and len(got) == 5003


def test_packing_round_trip(docs):
    pieces = packing.cut_into_pieces(docs.select("doc_id", "text"), tokenizer_path(), capacity=256)
    placed = packing.pack(pieces, capacity=256, shard=50).collect()
    library = Tokenizer.from_file(tokenizer_path())
    length = {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(TEXTS)}
    assert sum(r.length for r in placed if r.doc_id == 8) == length[8] and {r.doc_id for r in placed} == {*length, None}
    bins = {}
    for r in placed:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for items in map(sorted, bins.values()):
        ends = [0, *itertools.accumulate(n for _, n in items)]
        assert [o for o, _ in items] == ends[:-1] and ends[-1] <= 256


def test_exchanges_empty_a_bin():
    bins = packing.Bins([6, 3, 7, 4], 10)
    bins.items, bins.gaps = [[0, 1], [2], [3]], [1, 3, 6]
    bins.improve()
    assert sorted(map(sorted, filter(None, bins.items))) == [[0, 3], [1, 2]]


def test_quality_measures(docs):
    got = hosts.judge(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        text = TEXTS[r.doc_id] or "" if r.doc_id is not None else "one"
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(runs)
        again = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(5)}
        own = [x for x in text.split("\n") if x.split()]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.n_dup_lines == len(own) - len(set(own)) and r.base_failed == (len(words) < 10 or 5 * len(again) > len(words))


def test_a_failing_host_loses_its_documents(spark):
    rows = [("bad" if i < 40 else f"h{i % 9}", i < 36) for i in range(200)]
    got = {r.host: r.host_kept for r in hosts.host_verdicts(spark.createDataFrame(rows, "host string, base_failed boolean")).collect()}
    assert not got.pop("bad") and all(got.values())


def test_mix_meets_its_targets(spark):
    rows = [(i, " ".join(["w"] * (20 + i % 50)), [None, "a", "b", "c"][i % 4 if i % 3 else 1]) for i in range(900)]
    docs = spark.createDataFrame([*rows, (5000, None, "a")], "doc_id bigint, text string, source string")
    got = mixing.mix_sources(docs, block=8, shard_rows=100).collect()
    taken, target, size = Counter(), {}, {}
    for r in got:
        taken[r.source] += r.taken
        target[r.source], size[r.source] = r.target, r.source_size
        assert 0 <= r.taken <= 2 * r.size
    assert abs(sum(target.values()) / sum(size.values()) - 1.5) < 1e-9
    assert all(target[s] <= 2 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 0.02 * target[s] for s in size)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(5), block=8, shard_rows=100).collect()))
    assert mixing.repeat_documents(docs).columns == docs.columns and mixing.mix_sources(docs.limit(0)).count() == 0


def test_highest_quotients_win_blocks(spark):
    votes = {"a": 53, "b": 24, "c": 23}
    frame = spark.createDataFrame([*votes.items()], "item string, votes bigint")
    got = {r.item: r.blocks for r in mixing.apportion(frame, [], "item", F.lit(7)).collect()}
    quotients = sorted(((v / (2 * k + 1), s) for s, v in votes.items() for k in range(7)), reverse=True)[:7]
    assert got == Counter(s for _, s in quotients)


def test_token_counts_equal_the_library(docs):
    library = Tokenizer.from_file(tokenizer_path())
    for r in tokens.add_token_counts(docs, tokenizer_path()).collect():
        if r.doc_id is not None:
            assert r.n_tokens == len(library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids)
    emitted = FieldCounts(load_encoding(tokenizer_path())).__getitem__
    rng = np.random.default_rng(4)
    signs = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", " ", "　", "a", "é", "'s", "1", "!", "<|endoftext|>", "中"]
    for _ in range(400):
        text = "".join(rng.choice(signs, rng.integers(0, 25)))
        assert {tokens.count_tokens(text, emitted, c) for c in (5, 40, 1000) if "<|" not in text or c == 1000} == {
            len(library.encode(text, add_special_tokens=False).ids)
        }


PAGE = """<!DOCTYPE html><html><head><title>No</title><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></li></ul></nav><!-- <p>no</p> -->
<div class="cookie notice">We use cookies, many, many.</div>
<article><h1>A &amp; B</h1><p>First  line,<br>more <b>bold</b> &lt;text&gt;.<p>Second, with <a href="x>y">a link</a>.</p></article>
<div id='comments'><p>I, for one, disagree, strongly, with all of it.</p></div><aside>Ad</aside><footer>End</footer>"""


def test_wrappers_named_like_sidebars_keep_the_article():
    text = "<p>A first paragraph, with a comma.</p><p>And a second one.</p>"
    want = "A first paragraph, with a comma.\n\nAnd a second one."
    side = "<div class=sidebar><p>Other news</p></div>"
    for page in (
        f"<div class='content-sidebar-wrap'><article>{text}</article>{side}</div>",
        f"<form id=page><div>{text}</div>{side}</form>",
        f"<main><div class='share widget'>{text}</div>{side}</main>",
        f"<article>{text}</article><form><p>Your name</p></form>{side}",
    ):
        assert pages.main_text(page) == want


def test_an_article_keeps_its_title_and_short_sections():
    long = "A long section, with many commas, and words, and more of them, until the end. " * 5
    page = f"<div><p>Elsewhere, apart.</p></div><article><h1>Title</h1><div><p>{long}</p><p>{long}</p></div><h2>Notes</h2><div>Short.</div></article>"
    assert pages.main_text(page).split("\n\n") == ["Title", long.strip(), long.strip(), "Notes", "Short."]


def test_page_text(spark):
    rows = [(1, PAGE), (2, None), (3, ""), (4, "plain words"), (5, "<p>open <b>tags"), (6, "a < b")]
    got = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id int, html string")).collect()}
    assert got[1] == "A & B\n\nFirst line, more bold <text>.\n\nSecond, with a link."
    assert (got[2], got[3], got[4], got[5], got[6]) == ("", "", "plain words", "open tags", "a < b")


def test_small_sources_come_near_their_targets(spark):
    small = [(i, f"s{i:03}", "w " * 16) for i in range(500)]
    docs = spark.createDataFrame([*small, *((1000 + i, "large", "w " * 500) for i in range(100))], "doc_id bigint, source string, text string")
    taken = mixing.mix_sources(docs).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert len(taken) == 501 and all(abs(r.taken - r.target) <= 0.1 * r.target + 1 for r in taken)


def test_signs_are_no_letters():
    assert language.words_of("½ ² ① 3 _ Ⅷ É x²y 一") == ["é", "x", "y", "一"] and language.words_of(None) == language.words_of("½") == []


def test_lines_that_differ_in_white_space_around_them_are_one(spark):
    line = "this line stands on many sites"
    own = "text of its own, longer than the shared line above it"
    texts = [f"{line}\r\nfirst {own}", f"\t{line}\nsecond {own}", f"{line} \nthird {own}"]
    docs = spark.createDataFrame([(i, f"s{i}", t) for i, t in enumerate(texts)], "doc_id bigint, source string, text string")
    assert [r.lines_removed for r in lines.remove_boilerplate(docs).orderBy("doc_id").collect()] == [1, 1, 1]


# Made-up pages: a short article with long comments, and one whose parts no article element holds together.
PROSE = "The river rose in spring, as it did each year, and the old mill stood in water up to its door."


@pytest.mark.parametrize("name", ['class="comments"', 'id="comment-list"', 'class="wide user-comments"', 'id=disqus_thread'])
@pytest.mark.parametrize("article", ["article", "div"])
def test_long_comments_are_never_the_main_text(name, article):
    remarks = "".join(f"<div><p>I don't agree, number {i}, not at all, and {PROSE}</p></div>" for i in range(30))
    page = f"<body><{article}><p>{PROSE}</p></{article}><div {name}>{remarks}</div></body>"
    assert pages.main_text(page) == PROSE
    inside = f"<body><{article} class='post comments-open'><p>{PROSE}</p><section {name}>{remarks}</section></{article}></body>"
    assert pages.main_text(inside) == PROSE


def test_headings_and_short_sections_stay_without_an_article():
    links = "".join(f"<li><a href='/{i}'>Another page {i}</a></li>" for i in range(9))
    page = (
        f"<body><ul>{links}</ul><h1>The mill</h1><div><p>{PROSE}</p><p>{PROSE}</p></div><h2>Since then</h2><div>It is dry.</div>"
        f"<ul>{links}</ul><div><p>{PROSE}</p><p>{PROSE}</p></div><ul>{links}</ul></body>"
    )
    assert pages.main_text(page).split("\n\n") == ["The mill", PROSE, PROSE, "Since then", "It is dry.", PROSE, PROSE]


def test_stages_keep_columns_named_like_their_own(docs):
    extra = {n: F.lit(7) for n in ("_id", "_copy", "_none", "_source", "_gone", "_first", "_kept", "_predicted", "lines_removed", "lang_pred")}
    crowded = docs.withColumns(extra)
    unknown = language.identify(crowded, language.PieceModel([], {}))
    assert unknown.where("_predicted = 7 AND lang_pred = 'und'").count() == docs.count()
    for stage in (simhash.keep_one_of_each, mixing.repeat_documents, lines.remove_boilerplate):
        got, plain = stage(crowded), stage(docs)
        assert sorted(got.columns) == sorted(crowded.columns)
        assert got.where("_id = 7 AND _copy = 7 AND _gone = 7 AND _kept = 7").count() == plain.count() > 0
