"""Prefix trie of conversations: which openings they share, and what storing each once saves.

Conversations are sorted by their turns and cut into shards.  A shard indexes
every turn at every position by the set of its conversations, held as a bitmap;
a walk from the root intersects a node's members with those sets to find its
children.  Only nodes on the path where two shards meet have members in both,
and only these are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.llm.text import materialise

#: What is told of a node; sums are over its own subtree.
NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
#: ``path`` and ``parent_path`` name a node that other shards may share; ``ends`` lists ids until it is whole.
PARTIAL = f"{NODE}, ends_sha256 string, path binary, parent_path binary, shard int, ends string"
MERGED = f"{NODE}, ends_sha256 string, path binary, parent_path binary"


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` in order: a digest of role and text, and the text's bytes.

    ``turns`` has ``conv_id, turn, role, text`` and may have more columns.  A
    null turn number comes first; turns of equal number are ordered by digest,
    and a repeated row is a turn of its own.  Null roles and texts count as
    empty; rows without a conversation are left out.  A conversation becomes
    one row, so its digests (16 bytes a turn) must fit a task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn"), key.alias("key"), F.octet_length(text).alias("bytes"))
    told = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id"), turn.alias("turn"))
    gathered = told.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t["key"].alias("key"), t["bytes"].alias("bytes"))).alias("turns"))


def _continues(path: list[bytes] | None, depth: int, key: bytes) -> bool:
    return len(path) > depth and path[depth] == key


def walk(ids: list[int], paths: list[list[bytes]], sizes: list[list[int]], before=None, after=None) -> list[dict]:
    """All nodes of the trie of some conversations, parents first.

    ``ids`` ascend; ``before`` and ``after`` are the neighbouring shards'
    nearest paths.  A node on ``before`` was counted there, so it is not
    counted again, and one without children is a leaf only if ``after`` does
    not go through it.  So the sums of all shards add up.
    """
    postings: dict[tuple[int, bytes], int] = {}
    ended: dict[int, int] = {}
    for at, path in enumerate(paths):
        bit = 1 << at
        ended[len(path)] = ended.get(len(path), 0) | bit
        for turn in enumerate(path):
            postings[turn] = postings.get(turn, 0) | bit

    nodes: list[dict] = []
    stack = [((1 << len(ids)) - 1, 0, None, before is not None, after is not None, b"")] if ids else []
    while stack:
        members, depth, parent, counted, goes_on, key = stack.pop()
        first = (members & -members).bit_length() - 1
        n, size = members.bit_count(), sizes[first][depth - 1] if depth else 0
        ending = members & ended.get(depth, 0)
        rest = members ^ ending
        path = hashlib.md5((parent["path"] if parent else b"") + key).digest() if counted or goes_on else None
        node = {
            "conv_id": ids[first], "depth": depth, "n_convs": n, "n_children": 0,
            "n_leaves": int(not rest and not goes_on), "saved_tokens": (n - (not counted)) * size,
            "parent": parent, "path": path, "ending": ending,
        }
        nodes.append(node)
        if parent and not counted:
            parent["n_children"] += 1
        while rest:
            turn = paths[(rest & -rest).bit_length() - 1][depth]
            child = rest & postings[depth, turn]
            rest ^= child
            stack.append((
                child, depth + 1, node, counted and _continues(before, depth, turn), goes_on and _continues(after, depth, turn), turn
            ))
    for node in reversed(nodes):
        if node["parent"]:
            node["parent"]["n_leaves"] += node["n_leaves"]
            node["parent"]["saved_tokens"] += node["saved_tokens"]
    return nodes


def _ids_in(bits: int, ids: list[int]) -> str:
    """The ids of a bitmap's members, joined by commas."""
    found = []
    while bits:
        low = bits & -bits
        found.append(str(ids[low.bit_length() - 1]))
        bits ^= low
    return ",".join(found)


def _shard_nodes(rows: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("conv_id")
    ids = rows["conv_id"].tolist()
    before, after = edges["before"].iloc[0], edges["after"].iloc[0]
    shard = int(edges["shard"].iloc[0])
    told = []
    for node in walk(ids, rows["keys"].tolist(), rows["sizes"].tolist(), before, after):
        parent, ends = node["parent"], _ids_in(node["ending"], ids)
        whole = node["path"] is None
        told.append((
            node["conv_id"], node["depth"], parent and parent["conv_id"], node["n_convs"], node["n_children"], node["n_leaves"],
            node["saved_tokens"], hashlib.sha256(ends.encode()).hexdigest() if whole else None, node["path"],
            parent and parent["path"], shard, None if whole else ends,
        ))
    names = [field.split()[0] for field in PARTIAL.split(", ")]
    return pd.DataFrame(told, columns=names).astype({"parent_conv_id": "Int64"})


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the parts of each node, which arrive together and in order of their shards.

    Ids are hashed as they pass by, so a node where very many conversations
    end takes no more memory than another.
    """
    names = [field.split()[0] for field in MERGED.split(", ")]
    node, hashed = None, None

    def finished() -> list[dict]:
        return [] if node is None else [node | {"ends_sha256": hashed.hexdigest()}]

    for batch in batches:
        done = []
        for part in batch.to_dict("records"):
            if node is None or part["path"] != node["path"]:
                done += finished()
                node, hashed, listed = part, hashlib.sha256(), False
            else:
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[name] += part[name]
            if part["ends"]:
                hashed.update(("," * listed + part["ends"]).encode())
                listed = True
        yield pd.DataFrame(done, columns=names).assign(parent_conv_id=None)
    yield pd.DataFrame(finished(), columns=names).assign(parent_conv_id=None)


def build_trie(conversations: DataFrame, shard_turns: int = 50_000) -> DataFrame:
    """One row per distinct opening of ``conversations`` (as :func:`gather_turns` returns them).

    A node is a distinct sequence of first turns, from the empty one at the
    root on; it is named by ``conv_id``, the smallest conversation that starts
    with it, and its ``depth``.  ``n_convs`` counts its conversations,
    ``n_children`` its children and ``n_leaves`` the childless nodes of its
    subtree.  ``saved_tokens`` is what its subtree would save if each turn
    were stored once: the bytes of all turns but the first copy of each.
    ``ends_sha256`` is the SHA-256 of the ids of the conversations that end
    here, ascending and joined by commas.

    Shards hold about ``shard_turns`` turns.  Copies of one conversation, or
    of its opening, are spread over as many shards as they need.  Conversations
    without turns end at the root; no conversations give no rows.
    """
    rows = materialise(conversations.select(
        "conv_id", F.transform("turns", lambda t: t["key"]).alias("keys"), F.transform("turns", lambda t: t["bytes"]).alias("sizes")
    ), "conversations")
    turns = rows.agg(F.sum(F.size("keys") + 1)).first()[0] or 0
    dealt = rows.repartitionByRange(max(1, -(-turns // shard_turns)), "keys", "conv_id")
    dealt = materialise(dealt.withColumn("shard", F.spark_partition_id()), "shards")

    in_order = Window.orderBy("shard")  # one row per shard
    edges = dealt.groupBy("shard").agg(F.min("keys").alias("first"), F.max("keys").alias("last")).select(
        "shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after")
    )
    parts = materialise(dealt.groupBy("shard").cogroup(edges.groupBy("shard")).applyInPandas(_shard_nodes, PARTIAL), "nodes")

    names = [field.split()[0] for field in MERGED.split(", ")]
    shared = parts.where("path IS NOT NULL").repartition("path").sortWithinPartitions("path", "shard")
    shared = materialise(shared.mapInPandas(_merge, MERGED), "shared-nodes")
    nodes = parts.where("path IS NULL").select(names).unionByName(shared)
    heads = shared.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("head"))
    below = nodes.where("parent_path IS NOT NULL").join(heads, "parent_path").withColumn("parent_conv_id", F.col("head"))
    told = [n for n in names if n not in ("path", "parent_path")]
    return nodes.where("parent_path IS NULL").select(told).unionByName(below.select(told))
