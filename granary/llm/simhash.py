"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from granary.llm.components import connected_components
from granary.llm.text import fresh_name, materialise

#: Shingles hashed at once, which bounds the memory that a very long text takes.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    Words of the text with A-Z in lower case form shingles, each hashed with
    XXH64.  A bit is set when more than half of the hashes have it set.  A text
    shorter than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, dtype=np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for at in range(0, total, CHUNK):
        count = min(CHUNK, total - at)
        part = words[at : at + count + shingle - 1]
        runs = zip(*(part[k:] for k in range(shingle))) if len(part) >= shingle else [part]
        hashes = np.fromiter((digest(join(r), seed) for r in runs), dtype="<u8", count=count)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > total, bitorder="little")
    return int(bits.view("<i8")[0])


def _hashed(shingle: int, seed: int):
    @arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle, seed) for t in texts], pa.int64())

    return of


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct ``fp`` at most two bits apart.

    A fingerprint is cut into two halves.  Of two fingerprints that differ in at
    most two bits, one half differs in at most one, so both have that half's
    variant in which this bit is blanked.  Each fingerprint is indexed under the
    32 variants of either half, and those that meet alone under a variant are
    compared.

    Where three or more meet, comparing all pairs could grow with the square of
    the group.  These fingerprints are indexed again by whole values: each under
    itself and its 64 one-bit neighbours.  All that meet there are within one
    bit of the same value, hence within two of each other; there are at most
    65, and linking each to the smallest of them connects them all.
    """
    halves = prints.select(
        "fp", F.posexplode(F.array(F.shiftrightunsigned("fp", 32), F.col("fp").bitwiseAND(0xFFFFFFFF))).alias("side", "half")
    )
    variants = halves.select("fp", "side", "half", F.explode(F.sequence(F.lit(0), F.lit(31))).alias("i")).select(
        "fp", "side", "i", F.expr("half & ~shiftleft(1L, i)").alias("rest")
    )
    met = materialise(
        variants.groupBy("side", "i", "rest")
        .agg(F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b"))
        .where("n > 1"),
        "variants",
    )
    alone = met.where("n = 2 AND bit_count(a ^ b) <= 2").select("a", "b").distinct()

    both = F.explode(F.array(F.col("rest"), F.expr("rest | shiftleft(1L, i)"))).alias("half")
    busy = met.where("n > 2").select("side", both).distinct()
    crowded = halves.join(busy, ["side", "half"]).select("fp").distinct()
    near = crowded.select("fp", F.explode(F.sequence(F.lit(-1), F.lit(63))).alias("i")).select(
        "fp", F.expr("CASE WHEN i < 0 THEN fp ELSE fp ^ shiftleft(1L, i) END").alias("value")
    )
    least = near.groupBy("value").agg(F.min("fp").alias("b"), F.count("*").alias("n")).where("n > 1")
    linked = near.join(least, "value").where("fp <> b").select(F.col("fp").alias("a"), "b").distinct()
    return alone.unionByName(linked)


def _grouped(docs: DataFrame, shingle: int, seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows with their ``fp``, the ``component`` of each ``fp``, and of each component the row with the smallest id.

    That row is told by ``component_id`` and ``copy``, a hash of its text.
    """
    hashed = materialise(
        docs.select("doc_id", _hashed(shingle, seed)("text").alias("fp"), F.xxhash64("text").alias("copy")), "fingerprints"
    )
    by_id = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    prints = materialise(
        hashed.groupBy("fp").agg(F.min("doc_id").alias("doc_id"), F.min_by("copy", by_id).alias("copy")), "distinct"
    )
    nodes = connected_components(close_fingerprints(prints.select("fp")))
    grouped = prints.join(nodes, prints.fp == nodes.node, "left").select(
        "fp", "doc_id", "copy", F.coalesce("component", "fp").alias("component")
    )
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.min_by("copy", by_id).alias("copy"))
    return hashed, grouped.select("fp", "component"), least


def near_duplicates(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most two bits.

    Returns one row for each row of ``docs``: ``doc_id``, ``fingerprint`` (16
    hex digits) and ``component_id``, the smallest ``doc_id`` of the group, a
    document without partners being its own.  Null and empty texts share the
    fingerprint 0 and are linked like any other.  Rows without a ``doc_id``
    take part; a group of only such rows has a null ``component_id``.

    Copies have equal fingerprints, which are reduced to one before the search,
    so a text repeated very often costs no more than a single one.
    """
    hashed, grouped, least = _grouped(docs, shingle, seed)
    groups = materialise(grouped.join(least, "component").select("fp", "component_id"), "groups")
    return hashed.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """The documents without their near-duplicates: of each group the smallest ``doc_id`` stays.

    All columns of ``docs`` are kept.  Exactly one row of each group stays, also
    where different texts share a ``doc_id`` or have none.
    """
    keys = [fresh_name(docs, name) for name in ("_none", "_id", "_copy")]
    row = [F.col("doc_id").isNull().alias(keys[0]), F.coalesce("doc_id", F.lit(0)).alias(keys[1])]
    stay = _grouped(docs, shingle, seed)[2].select(F.col("component_id").alias("doc_id"), "copy").select(*row, F.col("copy").alias(keys[2]))
    keyed = docs.select("*", *row, F.xxhash64("text").alias(keys[2]))
    return keyed.join(stay, keys, "left_semi").dropDuplicates(keys).select(*docs.columns)
