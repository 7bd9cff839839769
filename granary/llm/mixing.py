"""Mix sources towards target weights by whole blocks of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.llm.text import fresh_name, materialise, word_count

#: Blocks that the smallest target is divided into, so that rounding doesn't decide what its source gives.
LEAST_BLOCKS = 16


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Words to take of each source: its part of ``share`` times all words, ``most`` times its own at most.

    ``sources`` has ``source`` and ``source_size``.  In code-point order, nulls
    last, they weigh ``weights`` in turn.  What a capped source leaves is shared
    by weight among the others.  Sorted by size over weight, the capped sources
    come first, so running sums tell where the cap ends.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    pool = F.sum("source_size").over(everything) * share - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = pool / F.sum("weight").over(rest)
    placed = weighed.withColumn("level", level).withColumn("place", F.row_number().over(by_room))
    capped = placed.withColumn("full", level * F.col("weight") >= most * F.col("source_size"))
    first_open = F.min(F.when(~F.col("full"), F.struct("place", "level"))).over(everything)
    common = first_open["level"]
    return capped.withColumn(
        "target", F.when(F.col("full"), most * F.col("source_size")).otherwise(common * F.col("weight")).cast("double")
    ).select("source", "source_size", "target")


def apportion(votes: DataFrame, keys: list[str], item: str, seats: Column) -> DataFrame:
    """Share whole blocks among the rows of each key by the highest quotients (Sainte-Laguë).

    ``votes`` has one row per ``item`` with positive ``votes``; ``seats`` is the
    number of blocks of its group.  A row's quotients are its votes divided by
    1, 3, 5 and so on, and the highest quotients of a group win a block each.
    The method gives a row its exact share to within about one block, so the
    blocks below that are settled at once and only the next few quotients of
    each row compete, however many blocks there are.  Adds ``blocks``.
    """
    group = Window.partitionBy(*keys)
    votes = votes.withColumn("_seats", seats.cast("bigint"))
    fair = F.col("votes") * F.col("_seats") / F.sum("votes").over(group)
    sure = votes.withColumn("_sure", F.greatest(F.floor(fair) - 1, F.lit(0)))
    open_ = sure.withColumn("_open", F.col("_seats") - F.sum("_sure").over(group))
    tries = open_.withColumn("_extra", F.explode(F.sequence(F.lit(0), F.lit(3))))
    quotient = F.col("votes") / (2 * (F.col("_sure") + F.col("_extra")) + 1)
    place = F.row_number().over(group.orderBy(quotient.desc(), F.col(item).asc_nulls_last(), "_extra"))
    won = tries.withColumn("_won", (place <= F.col("_open")).cast("int"))
    kept = [c for c in votes.columns if c != "_seats"]
    return won.groupBy(*kept).agg((F.first("_sure") + F.sum("_won")).alias("blocks"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block: int = 64,
    shard_rows: int = 2_000,
    seed: int = 42,
) -> DataFrame:
    """How many words of each document a mix takes that meets the sources' target weights.

    Blocks of ``block`` words, or fewer if a source's target is small, are
    apportioned to the sources by their targets, and each source's blocks to its shards by their words.  A source is dealt
    into shards of about ``shard_rows`` documents, so one with a third of all
    rows is worked on by many tasks.  A
    shard's documents follow each other in a seeded order, and its quota of
    blocks is taken from the start, going round again when the quota exceeds the
    shard.  The seed, not the order of rows, decides, so a rerun agrees.

    Returns one row for each row of ``docs``: ``doc_id``, ``source``, ``size``
    (words; null text: 0), ``source_size``, ``target`` and ``taken``.  A null
    source is a source of its own; empty documents take nothing.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text", F.lit(seed)).alias("tie"))
    return _mix(materialise(sized, "sizes"), weights, share, most, block, shard_rows, seed)


def _mix(sized: DataFrame, weights, share, most, block, shard_rows, seed) -> DataFrame:
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
    targets = source_targets(per_source, weights, share, most).join(
        per_source.select(F.col("source").alias("_s"), "_rows"), F.col("source").eqNullSafe(F.col("_s"))
    )
    voted = targets.where("target > 0").withColumnRenamed("target", "votes")
    everything = Window.partitionBy()
    unit = F.greatest(F.least(F.lit(block), F.floor(F.min("votes").over(everything) / LEAST_BLOCKS)), F.lit(1))
    total = F.round(F.sum("votes").over(everything) / F.col("unit"))
    blocks = apportion(voted.select("source", "votes", unit.alias("unit")), [], "source", total).select(
        F.col("source").alias("_b"), "blocks", "unit"
    )
    plan = materialise(
        targets.join(blocks, F.col("source").eqNullSafe(F.col("_b")), "left").select(
            F.col("source").alias("_s"), "source_size", "target", F.coalesce("blocks", F.lit(0)).alias("_blocks"), F.coalesce("unit", F.lit(1)).alias("_unit"),
            F.ceil(F.col("_rows") / shard_rows).cast("int").alias("_shards"),
        ),
        "targets",
    )
    shard = F.pmod(F.xxhash64("doc_id", "tie", F.lit(seed + 1)), F.col("_shards")).cast("int")
    dealt = sized.join(plan, F.col("source").eqNullSafe(F.col("_s"))).withColumn("shard", shard).drop("_s", "_shards")

    words = dealt.groupBy("source", "shard", "_blocks", "_unit").agg(F.sum("size").alias("votes")).where("votes > 0")
    quotas = apportion(words, ["source"], "shard", F.col("_blocks")).select(
        F.col("source").alias("_s"), F.col("shard").alias("_k"), "votes",
        F.least(F.col("blocks") * F.col("_unit"), F.floor(F.col("votes") * most)).alias("quota"),
    )
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", "tie", F.lit(seed)), "doc_id", "tie")
    placed = dealt.withColumn("_end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = placed.join(quotas, F.col("source").eqNullSafe(F.col("_s")) & (F.col("shard") == F.col("_k")), "left")
    rounds = F.floor(F.col("quota") / F.col("votes"))
    last = F.col("quota") - rounds * F.col("votes")
    part = F.greatest(F.least(last - (F.col("_end") - F.col("size")), F.col("size")), F.lit(0))
    return joined.select(
        "doc_id", "source", "size", "source_size", "target",
        F.coalesce(rounds * F.col("size") + part, F.lit(0)).cast("bigint").alias("taken"),
    )


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of a mix: each row of ``docs`` as often as the mix takes its words, in whole copies.

    A document of which at least half is taken counts as taken.  A document
    without words adds nothing to the mix and is left out.
    """
    mixed = mix_sources(docs, **options).where("taken > 0")
    key, source, size, times, copy = (fresh_name(docs, name) for name in ("_id", "_source", "_size", "_copies", "_copy"))
    copies = mixed.groupBy(F.col("doc_id").alias(key), F.col("source").alias(source), F.col("size").alias(size)).agg(
        F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias(times)
    )
    same = docs.doc_id.eqNullSafe(F.col(key)) & docs.source.eqNullSafe(F.col(source)) & (word_count(docs.text) == F.col(size))
    return docs.join(copies.where(F.col(times) > 0), same).select(
        *docs.columns, F.explode(F.sequence(F.lit(1), times)).alias(copy)
    ).drop(copy)
