"""Link documents whose sets of word n-grams are nearly equal, by a prefix-tree join.

Sets this similar have one of their rarest n-grams in common, so lines that many
documents share bring none together.  Documents that share such an n-gram fall
into a block, and only blocks are compared.  Within a block the sets, all in
one global order, form a prefix tree: a search carries its overlap down shared
branches and leaves every subtree whose remaining lengths can no longer reach
the threshold.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.components import components
from platewise.llm.storage import saved
from platewise.llm.words import filled, mixed, release_memory, shingles, text_slices

BLOCK_ROWS = 3000  # documents that one task compares at a time
PART_BYTES = 8 << 20  # text whose n-grams one task counts

#: Rows about a document, a slice of documents, or a slice's n-grams in one part of the corpus.
MARKS = ("doc_id long, n_shingles long, set_sum long, other long, slice string, part long, ids binary, "
            "numbers binary, counts binary")


def ngram_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's sorted distinct n-gram hashes; capital A-Z count as small letters."""
    hashes, offsets = shingles(pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), "")), size)
    return [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def place_in_corpus(sets: list[np.ndarray], parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct places of all n-grams, sorted, and for each n-gram the index of its own.

    A place is 2**32 times a part of the corpus' n-grams plus a number within it.
    N-grams that share a place only look more frequent than they are.
    """
    return np.unique(np.concatenate(sets) % np.uint64(parts << 32), return_inverse=True)


def packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers by their differences, byte by byte: where they mostly rise, the upper bytes nearly vanish."""
    steps = np.diff(numbers.astype(np.uint32), prepend=np.uint32(0))
    return zstandard.compress(np.ascontiguousarray(steps.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T).view("<u4")
    return np.cumsum(steps.ravel(), dtype=np.uint32)


def rarest(order: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(set, n-gram) of the rarest n-grams, so many that similar sets have one of them in common.

    ``order`` has all sets' n-grams, one set after another, as numbers in one
    global order.  At most n - ceil(n * percent / 100) of a set's n may be missing
    in a similar one, so the first of the shared ones is among one more than that.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = order[np.lexsort((order, owner))]
    start = np.cumsum(sizes) - sizes
    last = order[start + sizes - (percent * sizes + 99) // 100]
    chosen = order <= last[owner]  # with everything that ties with the last one
    return owner[chosen], order[chosen]


class PrefixTree:
    """Sorted sets as a tree of shared runs; sets leave it once they are found."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        order = sorted(range(len(sets)), key=lambda i: tuple(sets[i][:64]))
        self.parent: dict[int, dict] = {}
        waiting = [(order, 0, None)]
        while waiting:
            members, depth, above = waiting.pop()
            node, groups = self._node(members, depth, above)
            waiting += [(group, node["end"], node) for group in groups]
            if above:
                above["children"].append(node)
            else:
                self.root = node

    def _node(self, members: list[int], depth: int, parent: dict | None) -> tuple[dict, list[list[int]]]:
        """A node with the elements that all its members have next, and the members of each branch below."""
        first, last = self.sets[members[0]], self.sets[members[-1]]
        sizes = [len(self.sets[i]) for i in members]
        shortest, end = min(sizes), len(first) if len(members) == 1 else depth
        # Members are sorted by their first 64 elements, so the outermost two speak for all there.
        while len(members) > 1 and end < shortest and all(
                self.sets[i][end] == first[end] for i in (members if end >= 64 else members[-1:])):
            end += 1
        node = {"run": last[depth:end], "end": end, "low": min(sizes), "high": max(sizes), "alive": len(members),
                "parent": parent, "children": [], "here": []}
        groups: dict[int, list[int]] = {}
        for i in members:
            if len(self.sets[i]) == end:
                node["here"].append(i)
                self.parent[i] = node
            else:
                groups.setdefault(int(self.sets[i][end]), []).append(i)
        return node, list(groups.values())

    def remove(self, i: int) -> None:
        node = self.parent[i]
        node["here"].remove(i)
        while node:
            node["alive"] -= 1
            node = node["parent"]

    def similar(self, i: int, present: np.ndarray) -> list[int]:
        """Sets in the tree that are similar enough to set ``i``, whose elements ``present`` marks."""
        size, found = len(self.sets[i]), []
        need = lambda other: self.percent * (size + other) / (100 + self.percent)  # overlap for the threshold
        stack = [(self.root, 0)]
        while stack:
            node, overlap = stack.pop()
            if not node["alive"]:
                continue
            run, depth = node["run"], node["end"]
            if len(run):
                overlap += int(np.count_nonzero(present[run]))
                ahead = size - int(np.searchsorted(self.sets[i], run[-1], "right"))
                if overlap + min(ahead, node["high"] - depth) < need(node["low"]) - 1e-6 \
                        or node["high"] - depth + overlap < need(node["high"]) - 1e-6:
                    continue
            found += [j for j in node["here"] if (100 + self.percent) * overlap >= self.percent * (size + len(self.sets[j]))]
            stack += [(child, overlap) for child in node["children"]]
        return found


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that a chain of similar sets leads to.

    A found set leaves the tree, so a group of near copies costs about one
    search over it and not one for each pair.
    """
    group = np.arange(len(sets))
    if not sets:
        return group
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    coded = np.split(codes, np.cumsum([len(s) for s in sets])[:-1])
    tree, present, waiting = PrefixTree(coded, percent), np.zeros(len(values), bool), set(range(len(sets)))
    for first in range(len(sets)):
        if first not in waiting:
            continue
        frontier = [first]
        waiting.discard(first)
        tree.remove(first)
        while frontier and tree.root["alive"]:
            i = frontier.pop()
            present[coded[i]] = True
            for j in tree.similar(i, present):
                group[j] = first
                waiting.discard(j)
                tree.remove(j)
                frontier.append(j)
            present[coded[i]] = False
    return group


def link_similar(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles and component_id.

    Two documents link when their sets' intersection is at least ``percent`` of
    the union; component_id is the smallest doc_id that links lead to.  Empty and
    null texts link with nothing.  Rows with a null id keep a null component.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    parts = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = ngram_sets(batch["text"], size)
            sizes = np.array([len(s) for s in sets], np.int64)
            total = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            other = np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            yield filled(MARKS, doc_id=batch["doc_id"], n_shingles=sizes, set_sum=total, other=other)
            used = np.flatnonzero(batch["doc_id"].is_valid().to_numpy(zero_copy_only=False) & (sizes > 0))
            if not len(used):
                continue
            places, index = place_in_corpus([sets[i] for i in used], parts)
            name, ids = uuid.uuid4().hex, batch["doc_id"].take(pa.array(used)).to_numpy()
            # In rising order within each document they take less room.
            rising = np.sort((np.repeat(np.arange(len(used)), sizes[used]) << 32) + index.ravel())
            yield filled(MARKS, slice=[name], ids=[ids.tobytes()], numbers=[packed(rising & 0xFFFFFFFF)], counts=[sizes[used].tobytes()])
            counts = np.minimum(np.bincount(index), 255).astype(np.uint8)
            found, start = np.unique(places >> np.uint64(32), return_index=True)
            ends = [*start[1:], len(places)]
            yield filled(MARKS, slice=[name] * len(found), part=found.astype(np.int64),
                         numbers=[packed(places[a:b]) for a, b in zip(start, ends, strict=True)],
                         counts=[counts[a:b].tobytes() for a, b in zip(start, ends, strict=True)])

    def rank(part: pd.DataFrame) -> pd.DataFrame:
        """How frequent each n-gram of one part is; 0 for those of one document alone."""
        numbers = [unpacked(n) for n in part["numbers"]]
        _, index = np.unique(np.concatenate(numbers), return_inverse=True)
        total = np.bincount(index, np.frombuffer(b"".join(part["counts"]), np.uint8))
        ranks = np.split(np.minimum(4 * np.log2(total), 255).astype(np.uint8)[index], np.cumsum([len(n) for n in numbers])[:-1])
        del index, total
        release_memory()
        return pd.DataFrame({"slice": part["slice"], "part": part["part"], "ranks": [r.tobytes() for r in ranks],
                             "shared": [packed(n[r > 0]) for n, r in zip(numbers, ranks, strict=True)]})

    def choose(held: pd.DataFrame, ranked: pd.DataFrame) -> pd.DataFrame:
        """The rarest n-grams of a slice's documents, without those that no other document has."""
        ranked = ranked.sort_values("part")
        ranks = np.frombuffer(b"".join(ranked["ranks"]), np.uint8).astype(np.uint64)
        order = ranks << np.uint64(56)
        order[ranks > 0] += np.concatenate([unpacked(s) + (np.uint64(p) << np.uint64(32))
                                            for p, s in zip(ranked["part"], ranked["shared"], strict=True)])
        ids = np.frombuffer(held["ids"].iloc[0], np.int64)
        order = order[unpacked(held["numbers"].iloc[0])]
        owner, grams = rarest(order, np.frombuffer(held["counts"].iloc[0], np.int64), percent)
        owner, grams = ids[owner[grams > 0]], grams[grams > 0]
        # One row a slice for each n-gram; other documents that have it link to that row's.
        keys, first, where = np.unique(grams, return_index=True, return_inverse=True)
        pairs = np.unique(np.stack([owner, owner[first[where]]], 1), axis=0)
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        del order, ranks
        release_memory()
        return pd.DataFrame({"doc_id": np.concatenate([owner[first], pairs[:, 0]]),
                             "gram": pd.array(np.concatenate([keys.view(np.int64), pairs[:, 1]]), "Int64"),
                             "linked": np.repeat([False, True], [len(keys), len(pairs)])})

    marks = saved(docs.mapInArrow(read, MARKS), "ngram-slices")
    listed = marks.where("n_shingles is not null").select("doc_id", "n_shingles", "set_sum", "other")
    # Documents with one and the same set are a class; its smallest document stands for it.
    of_class = ["n_shingles", "set_sum", "other"]
    usable = listed.where("n_shingles > 0 and doc_id is not null")
    classes = usable.groupBy(*of_class).agg(F.min("doc_id").alias("least"))
    equal = saved(usable.join(classes, of_class).select("doc_id", "least"), "ngram-classes")
    ranked = marks.where("part is not null").select("slice", "part", "numbers", "counts").groupBy("part").applyInPandas(
        rank, "slice string, part long, ranks binary, shared binary")
    held = marks.where("ids is not null").select("slice", "ids", "numbers", "counts")
    chosen = saved(held.groupBy("slice").cogroup(ranked.groupBy("slice")).applyInPandas(
        choose, "doc_id long, gram long, linked boolean"), "rarest-ngrams")
    shared = chosen.where("not linked").select("doc_id", F.min("doc_id").over(Window.partitionBy("gram")).alias("least"))
    near = chosen.where("linked").select("doc_id", "gram")
    blocks = components(shared.where("doc_id <> least").union(near).toDF("a", "b"))
    blocks = blocks.select("node", "root").union(blocks.select("root", "root").distinct())
    members = blocks.join(equal.where("doc_id = least").select("doc_id").distinct(), F.col("node") == F.col("doc_id")).select("doc_id", "root")
    sizes = members.groupBy("root").agg(F.count("*").alias("n")).where("n > 1")
    total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # Small blocks share a task; a large one is cut, and every two of its parts meet in a task.
    cuts = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    tasks = members.join(sizes, "root").withColumn("cuts", cuts).withColumn("cut", F.pmod(F.xxhash64("doc_id"), F.col("cuts")))
    tasks = tasks.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))).select(
        "doc_id", F.when(F.col("cuts") == 1, F.pmod(F.xxhash64("root"), F.lit(total // BLOCK_ROWS * 4 + 1))).otherwise(F.col("root")).alias("block"),
        F.when(F.col("cuts") > 1, F.least("cut", "with")).otherwise(-1).alias("low"), F.greatest("cut", "with").alias("high"))

    def join_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates(["doc_id", "text"]).sort_values("doc_id")
        ids = block["doc_id"].to_numpy()
        group = linked_groups(ngram_sets(pa.array(block["text"], pa.string()), size), percent)
        found = ids != ids[group]
        release_memory()
        return pd.DataFrame({"a": ids[found], "b": ids[group[found]]})

    links = docs.join(tasks, "doc_id").groupBy("block", "low", "high").applyInPandas(join_block, "a long, b long")
    reached = components(links.union(equal.where("doc_id <> least")))
    return listed.select("doc_id", "n_shingles").join(reached, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
