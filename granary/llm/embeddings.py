"""Near-duplicate vectors by counting collisions in one-dimensional projections."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from granary.llm.components import connected_components
from granary.llm.text import materialise

#: Width of a window, in units of the distance at which vectors are just linked.
WIDTH = 2.7
#: Projections on which collisions of a pair are counted.
COUNTED = 32
#: Vectors of a crowded cell that are compared with each other at once.
BLOCK = 2048


def _same_window(width: float) -> float:
    """Probability that two normal projections, one deviation apart, fall in the same window of ``width``."""
    tail = math.erfc(width / math.sqrt(2))
    return 1 - tail - 2 / (math.sqrt(2 * math.pi) * width) * (1 - math.exp(-width * width / 2))


def plan_tables(vectors: int, threshold: float, recall: float, crowd: int = 100) -> tuple[int, int]:
    """Projections per table and tables, so that pairs at the threshold meet with probability ``recall``.

    Unrelated vectors are at right angles.  With more vectors, a cell is cut by
    more projections, so about ``crowd`` unrelated ones share it at any size.
    """
    reach = math.sqrt(2 - 2 * threshold)
    near, far = _same_window(WIDTH), _same_window(WIDTH * reach / math.sqrt(2))
    per_table = max(1, math.ceil(math.log(max(1, vectors / crowd)) / -math.log(far)))
    return per_table, max(1, math.ceil(math.log(1 - recall) / math.log(1 - near**per_table)))


def needed_collisions(recall: float) -> int:
    """The count that a pair at the threshold reaches on ``COUNTED`` projections with probability ``recall``."""
    p = math.erf(WIDTH / 2 / math.sqrt(2))
    missed, count = 0.0, 0
    while missed + (now := math.comb(COUNTED, count) * p**count * (1 - p) ** (COUNTED - count)) <= 1 - recall:
        missed, count = missed + now, count + 1
    return count


def _cells(per_table: int, tables: int, width: float, seed: int):
    @pandas_udf("array<bigint>")
    def of(batch: pd.Series) -> pd.Series:
        out: list[np.ndarray | None] = [None] * len(batch)
        usable: dict[int, list[int]] = {}
        for i, v in enumerate(batch):
            if v is not None and len(v) and np.isfinite(x := np.asarray(v, dtype=np.float64)).all() and x.any():
                usable.setdefault(len(x), []).append(i)
        for size, rows in usable.items():
            draw = np.random.default_rng([seed, size])
            ways = draw.standard_normal((size, per_table * tables))
            shift = draw.random(per_table * tables)
            mix = draw.integers(1, 1 << 62, size=(tables, per_table)) | 1
            x = np.array([batch.iloc[i] for i in rows], dtype=np.float64)
            x /= np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            windows = np.floor(x @ ways / width + shift).astype(np.int64).reshape(len(x), tables, per_table)
            keys = (windows * mix).sum(axis=2) ^ size
            for i, k in zip(rows, keys):
                out[i] = k
        return pd.Series(out)

    return of


def _compare(cell: pd.DataFrame, threshold: float, needed: int, half: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector that are first found in this cell, and the smallest vector linked to it in any way here."""
    x = np.array(cell.embedding.tolist(), dtype=np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    codes, table = np.array(cell.cells.tolist(), dtype=np.int64), int(cell.table.iloc[0])
    part, ids, copies = cell.part.to_numpy(), cell.vec_id.to_numpy(), cell.copies.to_numpy()
    ways = np.random.default_rng([seed, x.shape[1], 1]).standard_normal((x.shape[1], COUNTED))
    seen = (x @ ways).astype(np.float32)
    links, found = np.zeros(len(x), np.int64), []
    across = part.min() != part.max()
    for at in range(0, len(x), 128):
        rows = slice(at, at + 128)
        count = np.zeros((len(x[rows]), len(x)), np.int8)
        for k in range(COUNTED):
            count += np.abs(seen[rows, k, None] - seen[None, :, k]) <= half
        i, j = np.nonzero((count >= needed) & (x[rows] @ x.T >= threshold))
        i += at
        ok = (i != j) & (part[i] != part[j]) if across else i != j
        i, j = i[ok], j[ok]
        found.append((i, j))
        if table:
            new = ~(codes[i, :table] == codes[j, :table]).any(axis=1)
            i, j = i[new], j[new]
        links += np.bincount(i, copies[j], len(x)).astype(np.int64)
    least, i, j = ids.copy(), np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
    while len(i):
        before = least.copy()
        np.minimum.at(least, i, before[j])
        if (least == before).all():
            break
    return links, least


def link_vectors(
    vectors: DataFrame, threshold: float = 0.9, recall: float = 0.98, seed: int = 42, group_rows: int = 10_000
) -> DataFrame:
    """Count each vector's near-duplicates and group those linked by steps.

    Each table cuts the vectors by windows on a few one-dimensional projections,
    and only those in the same windows meet.  For a pair that meets, collisions
    are counted on further projections, in windows centred on one of the two;
    pairs with as many as near-duplicates have with probability ``recall`` are
    verified by cosine in double precision.  Links are therefore never wrong,
    and ``recall`` sets how many are found at the threshold; closer pairs are
    found almost surely.

    Pairs are never written out: a cell yields each vector's number of links,
    counted in the first table where the two meet, and the smallest vector it
    is linked to.  A crowded cell is cut into parts, and each pair of parts is
    compared by itself, so it's spread over tasks.  Equal vectors are searched
    as one that counts for all of them.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns one row per ``vec_id``
    (a repeated one stands for its smallest vector): ``n_links`` and
    ``component_id``, the smallest id reachable.  Vectors that are null, zero or
    hold a null or non-finite number have no links.
    """
    single = vectors.select("vec_id", "embedding").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    usable = F.expr("vec_id IS NOT NULL AND embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL)")
    copy = [F.when(usable, F.xxhash64(F.lit(k), "embedding")).alias(f"copy{k}") for k in (0, 1)]
    single = materialise(single.select("*", *copy), "vectors")
    distinct = materialise(
        single.where("copy0 IS NOT NULL").groupBy("copy0", "copy1", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    per_table, tables = plan_tables(distinct.count(), threshold, recall)
    reach = math.sqrt(2 - 2 * threshold)
    needed, half = needed_collisions(recall), WIDTH / 2 * reach
    celled = materialise(
        distinct.withColumn("cells", _cells(per_table, tables, WIDTH * reach, seed)("embedding")).where("cells IS NOT NULL"),
        "cells",
    )
    keys = celled.select("vec_id", F.posexplode("cells").alias("table", "cell"))
    shared = materialise(keys.groupBy("table", "cell").agg(F.count("*").alias("n")).where("n > 1"), "shared-cells")
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    met = (
        celled.select("vec_id", "embedding", "copies", "cells", F.posexplode("cells").alias("table", "cell")).join(shared, ["table", "cell"])
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("pair", F.least("part", "other") * parts + F.greatest("part", "other"))
    )
    compared_rows = shared.agg(F.sum(F.col("n") * parts)).first()[0] or 0
    groups = max(1, -(-compared_rows // group_rows))
    met = met.withColumn("task", F.pmod(F.xxhash64("table", "cell", "pair"), F.lit(groups)))

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, cell in rows.groupby(["table", "cell", "pair"], sort=False):
            links, least = _compare(cell, threshold, needed, half, seed)
            some = least != cell.vec_id.to_numpy()
            some |= links > 0
            out.append(pd.DataFrame({"vec_id": cell.vec_id[some], "n": links[some], "least": least[some]}))
        return pd.concat(out)

    columns = ["task", "table", "cell", "pair", "part", "vec_id", "embedding", "copies", "cells"]
    found = materialise(
        met.select(columns).groupBy("task").applyInPandas(compared, "vec_id bigint, n bigint, least bigint"), "links"
    )
    nodes = connected_components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    linked = materialise(
        celled.select("copy0", "copy1", "vec_id", "copies").join(counts, "vec_id", "left")
        .join(nodes.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "copy0", "copy1", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        ),
        "linked",
    )
    return single.select("vec_id", "copy0", "copy1").join(linked, ["copy0", "copy1"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
