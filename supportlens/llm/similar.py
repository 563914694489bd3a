"""Groups of near-duplicate texts by an exact Jaccard join of their word n-grams.

1. Count in how many texts each n-gram occurs, and order every text's n-grams
   from rare to frequent. Texts of which too few n-grams occur elsewhere can't
   have a partner and end here.
2. Two texts that are similar enough share an n-gram among the first few of this
   order. Such n-grams tie the remaining texts into clusters.
3. In each cluster, the sets are stored in a prefix tree and every set is joined
   with the tree: sets with a common beginning share its overlap count, and a
   subtree is left as soon as the lengths below it can't reach the threshold.

Clusters too large for one task are cut into parts that all hold the cluster's
hub; texts that aren't tied to the hub are then searched in all other parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.llm.blocks import BLOCK_BYTES, in_blocks, with_totals
from supportlens.llm.graphs import components
from supportlens.llm.words import distinct, mix, ngram_hashes, word_hashes
from supportlens.session import fresh_work_path, reliable_checkpoint

_SETS = "key bigint, n_shingles bigint, print_a bigint, print_b bigint, shingles array<bigint>, n_first int"
_PART_SHINGLES = 2_000_000  # of a cluster or a group of clusters that one task joins
_PART_WORK = 1_000_000_000  # sets times n-grams of a cluster that one task compares at most
_AT_ONCE = 1 << 16  # n-grams of a subtree that are compared in one go


def ngram_set(words: np.ndarray, n: int) -> np.ndarray:
    """The distinct n-grams of a text; of a shorter text, all its words as one."""
    return distinct(ngram_hashes(words, min(n, len(words)))) if len(words) else words


def _sets(texts: pa.ChunkedArray, n: int) -> Iterator[np.ndarray]:
    for chunk in texts.chunks:
        for first in range(0, len(chunk), 512):
            words, bounds = word_hashes(chunk.slice(first, 512))
            for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
                yield ngram_set(words[begin:end], n)


def _signed(value: np.uint64) -> int:
    return int(np.uint64(value).astype(np.int64))


def _fingerprint(shingles: np.ndarray) -> tuple[int, int]:
    return _signed(mix(shingles).sum()), _signed(mix(shingles ^ np.uint64(0xA5A5)).sum())


def _describe(docs: DataFrame, key: str, text: str, n: int, percent: int, block_bytes: int) -> DataFrame:
    """Size and fingerprint of every text's set; for texts that may have a
    partner, also the n-grams that occur elsewhere, rare ones first, and how many
    of these a partner must touch. Of equal sets in a block, one with a key carries them."""
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    blocks, count = in_blocks(rows, "key", "text", block_bytes)

    def keys_of(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        every = np.sort(np.concatenate([*_sets(block["text"], n), np.zeros(0, np.uint64)]))
        first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])[: len(every)])
        return every[first], np.diff(np.append(first, len(every))).astype(np.uint32)

    def use(block: pa.Table, keys: np.ndarray, totals: np.ndarray, _: tuple[int, int]) -> pa.Table:
        rows, seen = [], set()
        for named, shingles in zip(block["key"].is_valid().to_pylist(), _sets(block["text"], n), strict=True):
            size, prints = len(shingles), _fingerprint(shingles)
            uses = totals[np.searchsorted(keys, shingles)]
            shared = uses > 1
            # A partner has at least percent of these n-grams, so it has one of the first ones.
            first = size - (-(-size * percent // 100)) + 1 - int(size - shared.sum())
            carried = None
            if named and size and first > 0 and prints not in seen:
                seen.add(prints)
                rare_first = np.lexsort((shingles[shared], uses[shared]))
                carried = shingles[shared][rare_first].view(np.int64)
            rows.append((size, *prints, carried, max(first, 0)))
        names = ("n_shingles", "print_a", "print_b", "shingles", "n_first")
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int32())
        columns = zip(*rows, strict=True)
        return pa.table(
            {"key": block["key"]}
            | {name: pa.array(x, kind) for name, x, kind in zip(names, columns, kinds, strict=True)}
        )

    return with_totals(blocks, count, keys_of, use, _SETS, narrow=True)


@dataclass
class _Node:
    """An edge of n-grams in the prefix tree and what hangs below it."""

    grams: np.ndarray
    depth: int  # n-grams on the path, this edge included
    first: int  # place of the first set through this node, in the tree's order
    last: int = 0  # and after the last one
    least_size: int = 1 << 62
    longest: int = 0  # n-grams on the longest path through this node
    ends: list[int] = field(default_factory=list)  # sets that end here
    children: list[_Node] = field(default_factory=list)
    small: list[_Node] = field(default_factory=list)  # neighbouring small children, taken together


@dataclass
class PrefixTree:
    """Sorted number sequences whose common beginnings are stored once.

    All sequences also stand one after another in ``grams``, in the order of the
    tree, so that those below any node are one slice.
    """

    root: _Node
    order: np.ndarray  # the sets' positions in the given list
    grams: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def _gather_small(root: _Node, starts: np.ndarray) -> None:
    """Below large nodes, put neighbouring small subtrees together as far as they can be compared in one go."""
    todo = [root]
    while todo:
        node = todo.pop()
        if starts[node.last] - starts[node.first] <= _AT_ONCE:
            continue
        children, node.children = node.children, []
        for child in children:
            if starts[child.last] - starts[child.first] > _AT_ONCE:
                node.children.append(child)
                continue
            before = node.small[-1] if node.small else None
            if before and before.last == child.first and starts[child.last] - starts[before.first] <= _AT_ONCE:
                before.last = child.last
                before.least_size = min(before.least_size, child.least_size)
                before.longest = max(before.longest, child.longest)
            else:
                none = node.grams[:0]
                node.small.append(_Node(none, node.depth, child.first, child.last, child.least_size, child.longest))
        todo += node.children


def prefix_tree(sets: list[np.ndarray], sizes: list[int]) -> PrefixTree:
    """Store sets of numbers, each sorted and not empty."""
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
    root = _Node(np.zeros(0, np.int64), 0, 0)
    path, before = [root], root.grams
    for place, i in enumerate(order):
        own = sets[i]
        n = min(len(own), len(before))
        unlike = np.flatnonzero(own[:n] != before[:n])
        common = int(unlike[0]) if len(unlike) else n
        while path[-1].depth > common:
            node = path.pop()
            if path[-1].depth < common:  # cut the edge where the sets part
                upper = common - path[-1].depth
                fork = _Node(node.grams[:upper], common, node.first, node.last, node.least_size, node.longest, [], [node])
                node.grams = node.grams[upper:]
                path[-1].children[-1] = fork
                path.append(fork)
        if len(own) > common:
            leaf = _Node(own[common:], len(own), place)
            path[-1].children.append(leaf)
            path.append(leaf)
        path[-1].ends.append(i)
        for node in path:
            node.last = place + 1
            node.least_size = min(node.least_size, sizes[i])
            node.longest = max(node.longest, len(own))
        before = own
    starts = np.cumsum([0, *(len(sets[i]) for i in order)])
    _gather_small(root, starts)
    return PrefixTree(root, np.array(order), np.concatenate([sets[i] for i in order]), starts, np.array(sizes)[order])


def partners(tree: PrefixTree, own: np.ndarray, size: int, percent: int, marks: np.ndarray) -> Iterator[int]:
    """The sets in the tree whose Jaccard similarity with ``own`` reaches ``percent``.

    ``size`` and the tree's sizes may count n-grams beyond those in the tree.
    ``marks`` is an all-zero array over all n-gram numbers, left as it was. Small
    subtrees are compared as a whole.
    """
    marks[own] = 1
    todo = [(tree.root, 0, len(own))]
    while todo:
        node, overlap, ahead = todo.pop()
        if len(node.grams):
            overlap += int(np.count_nonzero(marks[node.grams]))
            ahead = len(own) - int(np.searchsorted(own, node.grams[-1], side="right"))
        most = overlap + min(ahead, node.longest - node.depth)
        if (100 + percent) * most < percent * (size + node.least_size):
            continue
        begin, end = tree.starts[node.first], tree.starts[node.last]
        if end - begin <= _AT_ONCE:
            starts = tree.starts[node.first : node.last] - begin
            overlaps = np.add.reduceat(marks[tree.grams[begin:end]], starts, dtype=np.int64)
            alike = (100 + percent) * overlaps >= percent * (size + tree.sizes[node.first : node.last])
            yield from tree.order[node.first + np.flatnonzero(alike)].tolist()
            continue
        # Sets that end at a node come before the longer ones that pass through it.
        ending = tree.sizes[node.first : node.first + len(node.ends)]
        alike = (100 + percent) * overlap >= percent * (size + ending)
        yield from tree.order[node.first + np.flatnonzero(alike)].tolist()
        todo += [(child, overlap, ahead) for child in node.children + node.small]
    marks[own] = 0


def _numbered(shingles: list[np.ndarray]) -> tuple[list[np.ndarray], int]:
    """The sets as sorted numbers, the n-grams of most sets first."""
    every, inverse, uses = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    number = np.empty(len(every), np.int64)
    number[np.argsort(-uses, kind="stable")] = np.arange(len(every))
    bounds = np.cumsum([len(x) for x in shingles])[:-1]
    return [np.sort(x) for x in np.split(number[inverse], bounds)], len(every)


def link(keys: list[int], sizes: list[int], shingles: list[np.ndarray], asking: list[bool], percent: int) -> list[tuple[int, int]]:
    """Links that tie together the sets which ``asking`` ones reach; none is lost,
    but sets that are tied already aren't compared again.

    If all ask, those tied to the first one needn't: a link of theirs to a set
    outside its group is found when that set asks.
    """
    sets, n = _numbered(shingles)
    tree, marks = prefix_tree(sets, sizes), np.zeros(n, dtype=np.uint8)
    group, members = list(range(len(keys))), {i: [i] for i in range(len(keys))}
    links, all_ask = [], all(asking)
    for i in (i for i, asks in enumerate(asking) if asks):
        if len(members) == 1:
            break
        if all_ask and i and group[i] == group[0]:
            continue
        for j in partners(tree, sets[i], sizes[i], percent, marks):
            a, b = sorted((group[i], group[j]), key=lambda g: len(members[g]))
            if a != b:
                links.append((keys[i], keys[j]))
                for k in members[a]:
                    group[k] = b
                members[b] += members.pop(a)
    return links


def _link_parts(parts: DataFrame, percent: int) -> DataFrame:
    """Links within each cluster of each ``task``; ``asks`` marks the sets to search for."""

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("rank", "ascending")])
        clusters = table["cluster"].to_numpy()
        bounds = np.flatnonzero(np.concatenate([[True], clusters[1:] != clusters[:-1], [True]]))
        links = []
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            own = table.slice(begin, end - begin).combine_chunks()
            shingles = own["shingles"].chunk(0)
            at = shingles.offsets.to_numpy()
            grams = np.split(shingles.values.to_numpy()[: at[-1]], at[1:-1]) if len(at) > 2 else []
            grams = [g if k else g[at[0] :] for k, g in enumerate(grams)]
            if grams:
                links += link(own["key"].to_pylist(), own["n_shingles"].to_pylist(), grams, own["asks"].to_pylist(), percent)
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return parts.groupBy("task").applyInArrow(join, "a bigint, b bigint")


def _links(sets: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Enough links between the sets of each cluster to tie every group together."""
    rows = sets.join(clusters, "key").withColumn("weight", F.size("shingles"))
    sizes = rows.groupBy("cluster").agg(
        F.sum("weight").alias("total"),
        F.count("*").alias("n_sets"),
        F.max_by("key", F.struct("n_ties", -F.col("key"))).alias("hub"),
    )
    # Cut in p parts, a cluster gives each task a p-th of its sets and of its n-grams.
    work = F.sqrt(F.col("total") * F.col("n_sets") / _PART_WORK)
    sizes = sizes.withColumn("parts", F.ceil(F.greatest(F.col("total") / _PART_SHINGLES, work)).cast("int"))
    rows = reliable_checkpoint(rows.join(sizes, "cluster"))
    total = rows.agg(F.sum("weight")).first()[0] or 0
    bins = max(1, -(-total // _PART_SHINGLES), rows.sparkSession.sparkContext.defaultParallelism)
    columns = ["task", "cluster", "rank", "key", "n_shingles", "shingles", "asks"]
    is_hub = F.col("key") == F.col("hub")
    placed = rows.withColumn(
        "part",
        F.explode(
            F.when(is_hub, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
                F.array(F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
            )
        ),
    )
    small = F.col("parts") == 1
    task = F.when(small, F.pmod(F.xxhash64("cluster"), F.lit(bins)).cast("string")).otherwise(
        F.concat_ws("/", "cluster", "part")
    )
    near = placed.withColumns({"task": task, "asks": F.lit(True), "rank": F.when(is_hub, -1).otherwise(F.col("key"))})
    near = reliable_checkpoint(_link_parts(near.select(columns), percent))
    large = rows.where(~small)
    if large.isEmpty():
        return near
    # In clusters of several parts, sets outside the hub's group look through the other parts.
    groups = components(near)
    named = large.join(groups.withColumnRenamed("node", "key"), "key", "left")
    named = named.withColumn("component", F.coalesce("component", "key"))
    hubs = named.where(is_hub).select("cluster", F.col("component").alias("hub_component"))
    loose = named.join(hubs, "cluster").where("component <> hub_component").withColumn(
        "batch", F.pmod(F.xxhash64("key", F.lit(1)), F.col("parts")).cast("int")
    )
    asking = loose.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    batches = loose.select("cluster", "batch").distinct()
    asked = placed.where(~small).where(~is_hub | (F.col("part") == 0)).join(batches, "cluster")
    task = F.concat_ws("/", "cluster", "part", "batch")
    far = asking.withColumns({"task": task, "asks": F.lit(True), "rank": F.col("key")}).select(columns)
    far = far.union(asked.withColumns({"task": task, "asks": F.lit(False), "rank": F.col("key")}).select(columns))
    return near.union(_link_parts(far, percent))


def similar_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    n: int = 5,
    percent: int = 80,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tie texts together whose sets of word n-grams have a Jaccard similarity of
    ``percent`` or more, directly or through other texts.

    Returns ``key``, ``n_shingles`` (the size of the text's set) and
    ``component_id`` (the smallest key of its group) for each row. A text of fewer
    than ``n`` words is one n-gram; null, empty and blank texts have none and stay
    alone. Rows with a repeated key are one text each and share a group if
    similar; a null key groups with nothing. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = fresh_work_path(spark, "ngram-sets")
    _describe(docs, key, text, n, percent, block_bytes).write.parquet(path)
    described = spark.read.parquet(path)
    prints = ["print_a", "print_b"]
    full = described.where("n_shingles > 0 and key is not null")
    equal = reliable_checkpoint(full.groupBy(*prints).agg(F.min("key").alias("first_key")))
    carried = full.where("shingles is not null").select(*prints, "n_shingles", "shingles", "n_first")
    sets = carried.dropDuplicates(prints).join(equal, prints).withColumnRenamed("first_key", "key").drop(*prints)
    sets = reliable_checkpoint(sets)
    touched = sets.select("key", F.explode(F.slice("shingles", 1, F.col("n_first"))).alias("gram"))
    ties = touched.groupBy("gram").agg(F.min("key").alias("least"), F.count("*").alias("uses")).where("uses > 1")
    ties = reliable_checkpoint(
        touched.join(ties, "gram").groupBy("key", "least").agg(F.sum("uses").alias("uses"))
    )
    clusters = components(ties.select("key", "least"))
    clusters = clusters.union(clusters.select("component", "component").distinct())
    counts = ties.groupBy("key").agg(F.sum("uses").alias("n_ties"))
    clusters = clusters.toDF("key", "cluster").join(counts, "key")
    links = _links(sets, clusters, percent)
    groups = components(links).toDF("first_key", "component_id")
    groups = equal.join(groups, "first_key", "left").withColumn("component_id", F.coalesce("component_id", "first_key"))
    found = described.select("key", "n_shingles", *prints).join(groups, prints, "left")
    alone = (F.col("n_shingles") == 0) | F.col("key").isNull() | F.col("component_id").isNull()
    return found.select(
        F.col("key").alias(key),
        "n_shingles",
        F.when(alone, F.col("key")).otherwise(F.col("component_id")).alias("component_id"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), n=3, percent=90)
