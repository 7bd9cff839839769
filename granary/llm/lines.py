"""Remove boilerplate: lines that many sites share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.llm.text import fresh_name, materialise

#: Letters of scripts that put no spaces between words.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
#: A word of a line; two letters without spaces count as one.
LINE_WORD = rf"[{UNSPACED}]{{1,2}}|[^\s{UNSPACED}]+"


def spread_lines(lines: DataFrame, min_sites: int | Column = 3, lg_k: int = 8) -> DataFrame:
    """The lines of ``lines (line, site, doc_id, copy)`` that stand on ``min_sites`` sites or more.

    ``min_sites`` may be a column that depends on the line alone.

    A HyperLogLog sketch per line estimates its distinct sites; sketches merge,
    so a very common line is reduced before the shuffle.  Where the estimate is
    within its error of ``min_sites``, distinct sites are counted exactly.
    Returns ``line`` and ``carrier``, the ``copy`` of its smallest ``doc_id``.
    """
    error = 3 * 1.04 / 2 ** (lg_k / 2)
    least = F.col("least")
    low, high = F.least(least - 1, least * (1 - error)), F.greatest(least + 1, least * (1 + error))
    lines = lines.withColumn("least", min_sites if isinstance(min_sites, Column) else F.lit(min_sites))
    estimated = materialise(
        lines.groupBy("line", "least").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(lg_k))).alias("sites"),
            F.min(F.struct("doc_id", "copy")).alias("first"),
        ).where(F.col("sites") >= low).select("line", "least", "sites", F.col("first.copy").alias("carrier")),
        "line-sites",
    )
    near = estimated.where(F.col("sites") <= high)
    exact = (
        lines.drop("least").join(near, "line").select("line", "least", "carrier", "site").distinct()
        .groupBy("line", "least", "carrier").agg(F.count("*").alias("sites")).where(F.col("sites") >= least)
    )
    return estimated.where(F.col("sites") > high).select("line", "carrier").unionByName(exact.select("line", "carrier"))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = 3, min_words: int = 4) -> DataFrame:
    """Drop lines that stand on ``min_sites`` or more distinct sites, from all texts alike.

    Short lines also recur by chance, so each word that a line has less than
    ``min_words`` asks for ``min_sites`` more sites.  Short lines without a
    letter or digit, such as rules and brackets, always stay.  Copies of one
    text count as a single document on the site of its smallest ``doc_id``, so
    that a text copied to many sites is not taken for boilerplate.

    An article that many sites carry with small changes also shares its lines.
    So a text that would lose over half of its characters keeps the lines of
    which it has the smallest ``doc_id``, as do its copies, and the article is
    not lost altogether.

    Returns every row and column of ``docs``, with ``text`` cleaned, and
    ``lines_removed``.  A text without such lines is unchanged, a null text
    stays null, and one made of such lines alone becomes empty.  A null site is
    a site of its own.  A column ``lines_removed`` of ``docs`` is replaced.
    """
    split = F.split("text", "\n")
    worded = F.filter(split, lambda x: F.regexp_like(x, F.lit(r"[\p{L}\p{N}]")) | (_missing(x, min_words) == 0))
    hashed = docs.select(
        F.xxhash64("text").alias("copy"), "doc_id", F.xxhash64(F.col(site)).alias("site"),
        F.array_distinct(F.transform(worded, lambda x: F.struct(
            _line(x).alias("line"), (min_sites * (1 + _missing(x, min_words))).alias("needed")
        ))).alias("lines"),
    ).where(F.size("lines") > 0)
    texts = materialise(
        hashed.groupBy("copy").agg(F.min(F.struct("doc_id", "site")).alias("at"), F.first("lines").alias("lines")).select(
            "copy", "at.doc_id", "at.site", "lines"
        ),
        "line-hashes",
    )
    lines = texts.select("copy", "doc_id", "site", F.inline("lines"))
    gone = (
        lines.join(spread_lines(lines, F.col("needed")), "line").groupBy("copy")
        .agg(F.collect_set("line").alias("_gone"), F.collect_set(F.when(F.expr("copy = carrier"), F.col("line"))).alias("_first"))
    )
    # A merge join at every size: the list of lines to drop grows with the corpus.
    copy, all_gone, first, rest = (fresh_name(docs, name) for name in ("_copy", "_gone", "_first", "_kept"))
    gone = materialise(gone, "boilerplate").withColumnsRenamed({"copy": copy, "_gone": all_gone, "_first": first}).hint("merge")
    joined = docs.join(gone, F.xxhash64("text") == F.col(copy), "left")
    kept = F.filter(split, lambda x: ~F.array_contains(all_gone, _line(x)))
    marked = joined.withColumn(rest, F.when(F.col(all_gone).isNotNull(), kept))
    carried = (F.size(first) > 0) & (2 * F.length(F.array_join(rest, "\n")) < F.length("text"))
    others = F.filter(split, lambda x: ~F.array_contains(F.array_except(all_gone, first), _line(x)))
    marked = marked.withColumn(rest, F.when(carried, others).otherwise(F.col(rest)))
    text = F.when(F.col(all_gone).isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    removed = F.when(F.col(all_gone).isNull(), 0).otherwise(F.size(split) - F.size(rest))
    return marked.select(
        *[text.alias(c) if c == "text" else F.col(c) for c in docs.columns if c != "lines_removed"],
        removed.cast("int").alias("lines_removed")
    )


def _line(text: Column) -> Column:
    """What tells a line from others: its text without the white space around it."""
    return F.xxhash64(F.btrim(text, F.lit(" \t\r\v\f")))


def _missing(text: Column, min_words: int) -> Column:
    """Words that a line has less than ``min_words``; most lines are long, which a look at their start tells."""
    is_long = F.regexp_like(text, F.lit(rf"^\s*(?:\S+\s+){{{min_words - 1}}}\S"))
    return F.when(is_long, 0).otherwise(F.greatest(F.lit(0), min_words - F.regexp_count(text, F.lit(LINE_WORD))))
