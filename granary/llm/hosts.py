"""Quality rules for documents and for the hosts they come from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions.columns import attach_one_row
from granary.llm.text import materialise

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5


def measure(docs: DataFrame, host: str = "source") -> DataFrame:
    """Counts over each whole text: words, their characters, symbols, repeated lines and repeated words.

    A word is repeated when it stands in a window of five words that occurs at
    least twice in the text.  Windows are compared by 64-bit hashes; only a text
    in which two are equal is sorted to find where they are.  A null text has
    no words.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id", F.col(host).alias("host"),
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]"))).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
    )
    counted = split.select(
        "doc_id", "host", "n_symbols",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    starts = F.when(F.size("hashes") >= WINDOW, F.sequence(F.lit(0), F.size("hashes") - WINDOW)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))
    placed = counted.withColumn("windows", windows)
    pairs = F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = placed.withColumn("ordered", F.when(repeats, F.sort_array(pairs)))
    again = F.filter(
        "ordered",
        lambda x, k: (x["w"] == F.get("ordered", k - 1)["w"]) | (x["w"] == F.get("ordered", k + 1)["w"]),
    )
    at = F.sort_array(F.transform(again, lambda x: x["i"]))
    covered = F.aggregate(
        at, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, i: F.struct((i + WINDOW).alias("end"), (s["n"] + i + WINDOW - F.greatest(s["end"], i)).alias("n")),
        lambda s: s["n"],
    )
    return ordered.select(
        "doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"),
    )


def host_verdicts(measured: DataFrame, most_failed: float = 0.5) -> DataFrame:
    """Each host's share of failed documents, shrunk towards that of all hosts, and whether it may stay.

    A beta prior is fitted to the hosts' rates by their mean and variance.  It
    counts like that many documents of an average host, so a host with a few
    failures among few documents isn't judged by them alone.
    """
    hosts = materialise(
        measured.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("int")).alias("n_failed")),
        "hosts",
    )
    rate = F.col("n_failed") / F.col("n_docs")
    moments = hosts.agg(F.avg(rate).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("var"))
    room = F.col("mean") * (1 - F.col("mean"))
    strength = F.when(room > 0, F.greatest(room / F.greatest("var", room / 1001) - 1, F.lit(1.0))).otherwise(1000.0)
    prior = moments.select("mean", strength.alias("strength"))
    shrunk = (F.col("n_failed") + F.col("mean") * F.col("strength")) / (F.col("n_docs") + F.col("strength"))
    return attach_one_row(hosts, prior).select("host", "n_docs", shrunk.alias("host_rate"), (shrunk <= most_failed).alias("host_kept"))


def judge(docs: DataFrame, host: str = "source", most_failed: float = 0.5) -> DataFrame:
    """Apply the rules to documents, then to their hosts, and join the hosts' verdicts back.

    A document fails with fewer than 10 words or with over 20 % of its words
    repeated.  It is kept if it passes and so does its host.  Returns one row
    for each row of ``docs``; a null host is a host of its own.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = materialise(measure(docs, host).withColumn("base_failed", failed), "measures")
    verdicts = host_verdicts(measured, most_failed).withColumnRenamed("host", "_host")
    return measured.join(verdicts, F.col("host").eqNullSafe(F.col("_host"))).select(
        *measured.columns, "host_rate", (~F.col("base_failed") & F.col("host_kept")).alias("kept")
    )
