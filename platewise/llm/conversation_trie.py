"""The prefix trie of conversations: which turns conversations share from their start.

A turn is reduced to a fixed-width id, so a conversation is one byte string whose
order sorts shared starts together, and equal conversations collapse into one row
with a count.  As in a burst trie, a head holds the suffixes below it in one
container.  A container that grows too large bursts: its suffixes' common start
becomes a run of nodes, and each next turn the head of a new container.  All others
are small enough for one task to sort and sweep into nodes.  Heads and their
containers are rows of tables, so any number of them lies over the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.storage import saved

TURN_BYTES = 20  # MD5 of role and text, then the number of words
CONTAINER_BYTES = 256 << 10
IDS_PER_BUCKET = 1 << 16

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string")
EMPTY_SHA256 = hashlib.sha256().hexdigest()


def turn_ids(conversations: DataFrame) -> DataFrame:
    """Each conversation's turn ids in order (conv_id, turns array<string>), as hexadecimal text.

    Turns are ordered by number, a null first; equal numbers by content hash.  A
    null role or text counts as empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    turn = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(words), 8, "0"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", turn.alias("id"))))
    return conversations.groupBy("conv_id").agg(F.transform(ordered, lambda t: t["id"]).alias("turns"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per path, from rows sorted by it: conversations, smallest id, and the hash of all ids in order."""
    path, count, first, digest = None, 0, None, None
    done: list[tuple] = []
    for batch in batches:
        for row in batch.to_pylist():
            if row["path"] != path:
                if digest:
                    done.append((path, count, first, digest.hexdigest()))
                path, count, first, digest = row["path"], 0, row["first"], hashlib.sha256()
            digest.update((("," if count else "") + row["ids"]).encode())
            count += row["count"]
        yield _rows(done, ["path", "n_convs", "conv_id", "ends"])
        done = []
    if digest:
        yield _rows([(path, count, first, digest.hexdigest())], ["path", "n_convs", "conv_id", "ends"])


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"path": pa.binary(), "ends": pa.string(), "ends_sha256": pa.string(), "trail": pa.list_(pa.string())}
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.int64())) for n, c in zip(names, columns, strict=True)], names)


def distinct_paths(conversations: DataFrame) -> DataFrame:
    """Equal conversations (conv_id, turns) as one row: path, n_convs, smallest conv_id, hash of all ids.

    The ids of one path are joined in buckets before they meet, and hashed as a
    stream, so that very many equal conversations need no room in memory.
    """
    path = F.unhex(F.array_join("turns", "")).alias("path")
    ids = F.sort_array(F.collect_list("conv_id"))
    buckets = (conversations.select(path, "conv_id", F.floor(F.col("conv_id") / IDS_PER_BUCKET).alias("bucket"))
               .groupBy("path", "bucket").agg(F.min("conv_id").alias("first"), F.count("*").alias("count"),
                                              F.array_join(ids.cast("array<string>"), ",").alias("ids")))
    ordered = buckets.repartition("path").sortWithinPartitions("path", "bucket")
    return ordered.drop("bucket").mapInArrow(_digests, "path binary, n_convs long, conv_id long, ends string")


def _turn(path: Column, number: Column) -> Column:
    return F.substring(path, number * TURN_BYTES + 1, TURN_BYTES)


def _words(turn: Column) -> Column:
    return F.conv(F.hex(F.substring(turn, 17, 4)), 16, 10).cast("long")


def _numbers(count: Column) -> Column:
    """0 to count - 1."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(F.array().cast("array<int>"))


def _oversized(containers: DataFrame) -> DataFrame:
    """Heads whose containers must burst, with all that their nodes need from above and the start their suffixes share."""
    low, high = F.col("low"), F.col("high")
    shorter = F.floor(F.least(F.length(low), F.length(high)) / TURN_BYTES)
    apart = F.filter(_numbers(shorter), lambda i: _turn(low, i) != _turn(high, i))
    return (containers.groupBy("head").agg(
        F.min("path").alias("low"), F.max("path").alias("high"), F.sum(F.length("path") + 1).alias("size"), F.count("*").alias("paths"),
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("words").alias("words"),
        F.first("parent_conv_id").alias("parent_conv_id"), F.first("trail").alias("trail"))
        .where((F.col("size") > CONTAINER_BYTES) & (F.col("paths") > 1))
        .withColumn("shared", F.coalesce(F.get(apart, F.lit(0)).cast("long"), shorter)))


def _burst(containers: DataFrame, heads: DataFrame) -> DataFrame:
    """Move suffixes below new heads, one for each turn after their common start; one that ends there is done."""
    above = heads.select("head", "shared", F.col("conv_id").alias("above"))
    rest = containers.join(above, "head").where(F.length("path") > F.col("shared") * TURN_BYTES)
    turn = _turn(F.col("path"), F.col("shared"))
    return rest.select(
        F.md5(F.concat(F.unhex("head"), turn)).alias("head"), F.substring("path", (F.col("shared") + 1) * TURN_BYTES + 1, 1 << 30).alias("path"),
        "n_convs", "conv_id", "ends", (F.col("depth") + F.col("shared") + 1).alias("depth"), _words(turn).alias("words"),
        F.col("above").alias("parent_conv_id"), F.concat("trail", F.array("head")).alias("trail"))


def sweep(suffixes: list[dict]) -> list[tuple]:
    """The nodes of one container, from its suffixes in order: the head's first, each before those below it."""
    top = suffixes[0]
    depth, words, parents = [top["depth"]], [top["words"]], [-1]
    first, convs, ends = [top["conv_id"]], [0], [EMPTY_SHA256]
    line, before = [0], b""
    for row in suffixes:
        path, same = row["path"], 0
        while same < len(path) and before[same:same + TURN_BYTES] == path[same:same + TURN_BYTES]:
            same += TURN_BYTES
        del line[same // TURN_BYTES + 1:]
        for start in range(same, len(path), TURN_BYTES):
            parents.append(line[-1])
            line.append(len(depth))
            depth.append(depth[parents[-1]] + 1)
            words.append(int.from_bytes(path[start + 16:start + TURN_BYTES], "big"))
            first.append(row["conv_id"])
            convs.append(0)
            ends.append(EMPTY_SHA256)
        node, before = line[-1], path
        convs[node], ends[node], first[node] = row["n_convs"], row["ends"], min(first[node], row["conv_id"])
    children, leaves, saves = [0] * len(depth), [0] * len(depth), [0] * len(depth)
    for node in range(len(depth) - 1, -1, -1):
        leaves[node] = leaves[node] or 1
        saves[node] += (convs[node] - 1) * words[node]
        if node:
            parent = parents[node]
            convs[parent] += convs[node]
            first[parent] = min(first[parent], first[node])
            children[parent] += 1
            leaves[parent] += leaves[node]
            saves[parent] += saves[node]
    above = [top["parent_conv_id"], *(first[p] for p in parents[1:])]
    trails = [top["trail"], *[None] * (len(depth) - 1)]
    return list(zip(first, depth, above, convs, children, leaves, saves, ends, trails, strict=True))


def _sweep_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in NODE.split(", ")] + ["trail"]
    held: list[dict] = []
    for batch in batches:
        nodes = []
        for row in batch.to_pylist():
            if held and row["head"] != held[0]["head"]:
                nodes += sweep(held)
                held = []
            held.append(row)
        yield _rows(nodes, names)
    if held:
        yield _rows(sweep(held), names)


def _head_nodes(heads: DataFrame, swept: DataFrame) -> DataFrame:
    """Nodes of the heads that burst, from the sums over everything below them."""
    number = F.posexplode(_numbers(F.col("shared") + 1)).alias("place", "_")
    turn = F.transform(_numbers(F.col("shared")), lambda i: _words(_turn(F.col("low"), i)))
    heads = heads.withColumn("turn_words", F.concat(F.array("words"), turn))
    saving = lambda words: F.aggregate(words, F.lit(0).cast("long"), lambda a, w: a + w) * (F.col("n_convs") - 1)
    below = (swept.where("trail is not null").select("trail", "n_leaves", "saved_tokens")
             .union(heads.select("trail", F.lit(0).cast("long"), saving(F.col("turn_words")))))
    sums = (below.where(F.size("trail") > 0).select(F.posexplode("trail").alias("place", "head"), F.size("trail").alias("size"), "n_leaves", "saved_tokens")
            .groupBy("head").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below"),
                                 F.sum((F.col("place") == F.col("size") - 1).cast("long")).alias("branches")))
    last = F.col("place") == F.col("shared")
    rest = F.slice("turn_words", F.col("place") + 1, F.size("turn_words"))
    return (heads.join(sums, "head").select("*", number).select(
        "conv_id", (F.col("depth") + F.col("place")).alias("depth"),
        F.when(F.col("place") == 0, F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"), "n_convs",
        F.when(last, F.col("branches")).otherwise(1).cast("long").alias("n_children"), "n_leaves",
        (F.col("below") + saving(rest)).alias("saved_tokens"),
        F.when(last, F.coalesce("ends", F.lit(EMPTY_SHA256))).otherwise(EMPTY_SHA256).alias("ends_sha256")))


def build(conversations: DataFrame) -> DataFrame:
    """All nodes of the trie over conversations (conv_id, turns), as ``turn_ids`` gives them."""
    waiting = saved(distinct_paths(conversations).select(
        F.md5(F.lit("")).alias("head"), "path", "n_convs", "conv_id", "ends", F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("words"), F.lit(None).cast("long").alias("parent_conv_id"), F.array().cast("array<string>").alias("trail")), "suffixes")
    small, burst = [], []
    while True:
        heads = saved(_oversized(waiting), "heads")
        if heads.isEmpty():
            break
        # A path that ends where its head's common start ends closes that node.
        closing = waiting.join(heads.select("head", "shared"), "head").where(F.length("path") == F.col("shared") * TURN_BYTES)
        burst.append(heads.join(closing.select("head", "ends"), "head", "left"))
        small.append(waiting.join(heads.select("head"), "head", "left_anti"))
        waiting = saved(_burst(waiting, heads), "suffixes")
    containers = reduce(DataFrame.unionByName, small, waiting)
    swept = containers.repartition("head").sortWithinPartitions("head", "path").mapInArrow(_sweep_containers, NODE + ", trail array<string>")
    if not burst:
        return swept.drop("trail")
    swept = saved(swept, "nodes")
    return swept.drop("trail").unionByName(_head_nodes(reduce(DataFrame.unionByName, burst), swept))
