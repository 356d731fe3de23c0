"""Texts whose sets of word n-grams are nearly the same, joined exactly and grouped.

Two texts link when the Jaccard similarity of their sets of shingles (runs
of consecutive words) reaches a threshold; the groups are the connected
components of these links.  No link between different texts is lost, and no
pairs are listed: equal sets are one node from the start, and a group of
near copies is joined by as few verified links as hold it together.

1. Every shingle is hashed.  A text of which too many shingles stand in no
   other text has no link; a count over some of the hashes, dealt into
   buckets, rules out nearly all such texts, however common a passage is that
   they share.
2. The hashes of the texts left are dealt into groups.  The sets of two linked
   texts differ in few shingles; with more groups than that, one group at
   least holds the same shingles in both.  Nodes that share the content of a
   group are candidates.
3. Candidates that hang together meet in one place, split into blocks where
   they are many.  There, the number of shingles in each of a few groups makes
   a text a point, and the points go into an R-tree.  The sum of the smaller
   coordinates bounds how many shingles two texts can share, or a text and any
   point in a box, so most pairs are ruled out without a look at their sets.
4. What is left is verified on the sets themselves.

Words are parted by ASCII white space, with A-Z in lower case.  A text with
fewer words than a shingle has one shingle, all its words; a text without
words, or a null, has none and links with nothing.  Repeated rows and ids are
texts of their own.  Other columns pass through, and those named like a result
are replaced; a table without rows gives none.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from bidlake.llm.texts import blocks, lower_ascii, parts, read_table, text_column, utf8, with_columns_in_batches
from bidlake.operators.graph import connected_components
from bidlake.operators.joins import fits_broadcast, lookup_join, split_join
from bidlake.session import materialize, path_join, run_dir

# Coordinates of the points in the R-tree, and points or boxes in each of its boxes.
DIMENSIONS = 64
BOX = 32
# Groups this fine tell all hashes of a set apart.
FINEST_GROUPS = 1 << 22
# Shingles that meet in one task at most, unless a single text has more.
BLOCK_SHINGLES = 4_000_000
# To find texts without links, so many times the share of hashes is counted that a linked text may lack; two hashes
# count as one if ``KEY_BYTES`` bytes are equal.
COUNTED = 2.5
KEY_BYTES = 5
# Hashes counted at a time, on average.  With so few, nearly each hash that a text shares is alone in its bucket, and
# a text has as many counts in a large table as in a small one.
BUCKET_HASHES = 30_000


class Rule(NamedTuple):
    """Texts link if at least ``percent`` of the shingles of ``size`` words in either are in both."""

    size: int = 5
    percent: int = 80

    def linked(self, common: int, first: int, second: int) -> bool:
        return 100 * common >= self.percent * (first + second - common)

    def needed(self, first: np.ndarray | int, second: np.ndarray | int) -> np.ndarray | int:
        """The least number of common shingles with which sets of these sizes link."""
        return -(-self.percent * (first + second) // (100 + self.percent))

    def classes(self, largest: int) -> np.ndarray:
        """The least size of each size class; linked sets are in the same or in neighbouring classes."""
        least = [1, 2]
        while least[-1] <= largest:
            least.append(max(least[-1] + 1, 100 * (least[-1] - 1) // self.percent + 1))
        return np.array(least)

    def apart(self, size: Column) -> Column:
        """How many shingles of a set of this size a linked set may lack."""
        return F.floor(size * (100 - self.percent) / 100)

    def counted(self) -> np.uint64:
        """Hashes below this are counted."""
        return np.uint64(min((1 << 64) - 1, int((1 << 64) * COUNTED * (100 - self.percent) / 100)))

    def differences(self, largest: int) -> int:
        """In how many shingles two linked sets differ at most, if neither has more than ``largest``."""
        return 2 * largest * (100 - self.percent) // (100 + self.percent)


def mix(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``data`` begins, and its hash.

    The hash of a word is a polynomial in its bytes, taken as a difference
    of running sums over all of them.
    """
    data = lower_ascii(data)
    word = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    power = np.full(len(data), _BASE, np.uint64)
    power[:1] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * np.cumprod(power))])
    back = np.full(len(data), _INVERSE, np.uint64)
    back[:1] = 1
    return starts, mix((sums[ends] - sums[starts]) * np.cumprod(back)[starts])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The set of each text's shingles, as sorted 64-bit hashes."""
    for first, last in blocks(offsets):
        # A byte of white space between texts keeps their words apart.
        own, bounds = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        own = np.insert(own, bounds[1:-1], 32)
        starts, words = word_hashes(own)
        edges = np.searchsorted(starts, bounds + np.arange(len(bounds)))
        joined = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for place in range(size):
            joined = mix(joined + words[place:place + len(joined)])
        for low, high in zip(edges, edges[1:]):
            if high - low >= size:
                yield np.unique(joined[low:high - size + 1])
            else:
                few = np.full(min(1, high - low), high - low, np.uint64)
                for word in words[low:high]:
                    few = mix(few + word)
                yield few


def group_edges(own: np.ndarray, groups: int) -> np.ndarray:
    """Where each of ``groups`` equal ranges of hashes begins in the sorted set, and its length."""
    least = np.arange(groups, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // groups)
    return np.append(np.searchsorted(own, least), len(own))


def content_keys(own: np.ndarray, rule: Rule) -> np.ndarray:
    """Keys of the contents of a set's groups; any two linked sets have one in common.

    Sets are compared within their size class and with the next one, each
    with as many groups as the class needs, and some more for those that
    chance leaves empty, which say nothing.  Where a set still has too few
    filled ones to be sure of one without a difference, groups twice as fine
    are added, by both sets of such a pair.
    """
    if not len(own):
        return own
    classes = rule.classes(100 * len(own) // rule.percent + 2)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(own + np.uint64(1)))])
    made = []
    for number in (at := int(np.searchsorted(classes, len(own), "right")), at + 1):
        differences = rule.differences(int(classes[number]) - 1)
        groups = differences + 1
        groups += math.ceil(1.5 * groups * math.exp(-classes[max(0, number - 1)] / groups))
        while True:
            edges = group_edges(own, groups)
            filled = np.flatnonzero(edges[1:] > edges[:-1])
            content = sums[edges[filled + 1]] - sums[edges[filled]]
            made.append(mix(content + np.uint64(number * 64 + groups.bit_length())))
            if len(filled) > differences or groups > FINEST_GROUPS:
                break
            groups *= 2
    return np.concatenate(made)


def with_sets(docs: DataFrame, rule: Rule, text: str = "text") -> DataFrame:
    """``docs`` with ``n_shingles``, ``n_counted`` of them that are counted, and ``node``, a hash of the whole set (null for none)."""
    fields = [T.StructField(name, T.LongType()) for name in ("n_shingles", "n_counted", "node")]

    def setup() -> Callable[[pa.Array], list[pa.Array]]:
        def run(column: pa.Array) -> list[pa.Array]:
            sets = list(shingle_sets(*utf8(column), rule.size))
            return [pa.array(values, pa.int64()) for values in (
                map(len, sets), (np.searchsorted(own, rule.counted()) for own in sets), map(_node, sets))]

        return run

    return with_columns_in_batches(text_column(docs, text), [text], fields, setup, drop=(text,))


def _node(own: np.ndarray) -> int | None:
    return int(mix(mix(own).sum(keepdims=True)).view(np.int64)[0]) if len(own) else None


def tally(bucket: pa.Table) -> pa.Table:
    """``(node, shared)``: how many of the hashes in a bucket each node shares with another."""
    joined = lambda name, kind: np.frombuffer(b"".join(bucket[name].to_pylist()), kind)
    node = joined("nodes", np.int64)
    if bucket["bucket"][0].as_py() < 0:  # counts that a batch has made already
        return pa.table({"node": node, "shared": joined("keys", np.int64)})
    key = np.zeros((len(node), 8), np.uint8)
    key[:, :KEY_BYTES] = joined("keys", np.uint8).reshape(-1, KEY_BYTES)
    key = key.view(np.uint64).ravel()
    order = np.lexsort((node, key))
    key, node = key[order], node[order]
    new = np.append(True, (key[1:] != key[:-1]) | (node[1:] != node[:-1]))
    key, node = key[new], node[new]
    same = key[1:] == key[:-1]
    nodes, counts = np.unique(node[np.append(same, False) | np.append(False, same)], return_counts=True)
    return pa.table({"node": nodes, "shared": counts})


def shared_shingles(docs: DataFrame, n_buckets: int, rule: Rule, text: str = "text") -> DataFrame:
    """``(node, shared)``: how many of the counted hashes each set shares with others, or more; none: no row.

    A hash that several texts of a batch share is counted there and leaves the
    batch once, as node 0, so a common passage fills no bucket.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole, 1 << 25)):
            sets = {_node(own): own[:np.searchsorted(own, rule.counted())] for own in shingle_sets(*utf8(batch.column(0)), rule.size)}
            held = np.concatenate([np.zeros(0, np.uint64), *sets.values()])
            if not len(held):
                continue
            holder = np.repeat(np.array([node or 0 for node in sets]), list(map(len, sets.values())))
            key, first, where, count = np.unique(held, return_index=True, return_inverse=True, return_counts=True)
            shared, times = np.unique(holder[count[where] > 1], return_counts=True)
            node, bucket = np.where(count > 1, 0, holder[first]), key % np.uint64(n_buckets)
            order = np.lexsort((node, bucket))
            node, bucket = node[order], bucket[order].astype(np.int64)
            short = (key[order] // np.uint64(n_buckets)).view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
            edges = [*np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(bucket)]
            spans = list(zip(edges, edges[1:]))
            yield pa.RecordBatch.from_arrays([
                pa.array([*bucket[edges[:-1]], -1 - int(key[0] % np.uint64(n_buckets))], pa.int64()),
                pa.array([*(short[a:b].tobytes() for a, b in spans), times.astype(np.int64).tobytes()], pa.binary()),
                pa.array([*(node[a:b].tobytes() for a, b in spans), shared.tobytes()], pa.binary())], names=["bucket", "keys", "nodes"])

    dealt = text_column(docs.select(text), text).mapInArrow(run, "bucket long, keys binary, nodes binary")
    return dealt.groupBy("bucket").applyInArrow(tally, "node long, shared long").groupBy("node").agg(F.sum("shared").alias("shared"))


def possible_nodes(docs: DataFrame, sizes: DataFrame, rule: Rule, text: str = "text") -> DataFrame:
    """``(node, text)``: the texts that share enough shingles with others to have a link, one of each node."""
    counted = sizes.agg(F.sum("n_counted")).first()[0] or 0
    shared = shared_shingles(docs, 1 + counted // BUCKET_HASHES, rule, text)
    alone = F.col("n_counted") - F.coalesce("shared", F.lit(0))
    possible = sizes.join(shared, "node", "left").where(alone <= rule.apart(F.col("n_shingles"))).select("node")
    folder = run_dir(docs.sparkSession, "similar-texts")
    possible = materialize(possible, path_join(folder, "possible"))
    possible = F.broadcast(possible) if fits_broadcast(possible) else possible
    texts = texts_of_nodes(docs, rule, text).join(possible, "node").groupBy("node").agg(F.first("text").alias("text"))
    return materialize(texts, path_join(folder, "texts"))


def candidate_links(docs: DataFrame, rule: Rule, text: str = "text") -> DataFrame:
    """``(src, dst)``: nodes that share the content of a group, each with the smallest that does.

    A batch first joins its own nodes, so that a key that many texts share
    leaves it once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, keys = [], []
            for part in parts(batch):
                for own in shingle_sets(*utf8(part.column(0)), rule.size):
                    if len(own):
                        nodes.append(_node(own))
                        keys.append(content_keys(own, rule))
            if nodes:
                holder = np.repeat(np.array(nodes), list(map(len, keys)))
                key, first, where = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
                linked = np.unique(np.stack([holder, holder[first][where]]), axis=1)
                linked = linked[:, linked[0] != linked[1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([holder[first], linked[0]])),
                    pa.array(np.concatenate([key.view(np.int64), linked[1]])),
                    pa.array(np.repeat([False, True], [len(key), linked.shape[1]]))], names=["node", "other", "link"])

    found = text_column(docs.select(text), text).mapInArrow(run, "node long, other long, link boolean")
    # A link of its own batch is a key of its own, with one row.
    least = F.min("node").over(Window.partitionBy("link", "other", F.when(F.col("link"), F.col("node"))))
    links = found.select("node", F.when(F.col("link"), F.col("other")).otherwise(least).alias("least"))
    return links.where("node != least").select(F.col("node").alias("src"), F.col("least").alias("dst")).distinct()


class PointTree:
    """An R-tree of shingle counts: points, packed into boxes level by level.

    A level holds the largest coordinates below each box and its smallest set.
    """

    def __init__(self, sets: list[np.ndarray]):
        points = np.array([np.diff(group_edges(own, DIMENSIONS)) for own in sets], np.int32)
        self.levels = [(points, np.array(list(map(len, sets))))]
        while len(self.levels[-1][0]) > BOX:
            most, least = self.levels[-1]
            starts = np.arange(0, len(most), BOX)
            self.levels.append((np.maximum.reduceat(most, starts), np.minimum.reduceat(least, starts)))

    def near(self, number: int, rule: Rule) -> np.ndarray:
        """The points before ``number`` whose sets may share enough with its own."""
        point, size = (values[number] for values in self.levels[0])
        found = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            most, least = self.levels[depth]
            found = found[found * BOX**depth < number]
            found = found[np.minimum(most[found], point).sum(axis=1) >= rule.needed(least[found], size)]
            if depth:
                found = (found[:, None] * BOX + np.arange(BOX)).ravel()
                found = found[found < len(self.levels[depth - 1][0])]
        return found


def verified_links(nodes: list[int], sets: list[np.ndarray], rule: Rule) -> list[tuple[int, int]]:
    """Links that join the same nodes as all links between them do, none of them needless.

    A node is compared only with nodes that it is not yet joined to, those
    with the most links first: one of these usually settles it.
    """
    order = sorted(range(len(nodes)), key=lambda i: (len(sets[i]), nodes[i]))
    nodes, sets = [nodes[i] for i in order], [sets[i] for i in order]
    tree, group, links = PointTree(sets), np.arange(len(nodes)), []
    popular = np.zeros(len(nodes), np.int64)
    for number in range(1, len(nodes)):
        near = tree.near(number, rule)
        near = near[np.argsort(-popular[near], kind="stable")]
        while len(near):
            other, near = near[0], near[1:]
            common = len(np.intersect1d(sets[number], sets[other], assume_unique=True))
            if rule.linked(common, len(sets[number]), len(sets[other])):
                links.append((nodes[number], nodes[other]))
                popular[other] += 1
                group[group == group[number]] = group[other]
                near = near[group[near] != group[other]]
    return links


def texts_of_nodes(docs: DataFrame, rule: Rule, text: str = "text") -> DataFrame:
    """``(node, text)``: from each batch one text of every node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int | None] = {None}
            for part in parts(batch):
                nodes = [_node(own) for own in shingle_sets(*utf8(part.column(0)), rule.size)]
                new = [i for i, node in enumerate(nodes) if node not in seen and not seen.add(node)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([nodes[i] for i in new], pa.int64()), part.column(0).take(pa.array(new, pa.int64()))], names=["node", "text"])

    return docs.select(text).mapInArrow(run, "node long, text string")


def places(candidates: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(node, component, low, high)``: where each candidate meets others.

    ``candidates`` holds ``(id, component)``, ``sizes`` ``(node, n_shingles)``.
    The nodes of a large component are dealt into blocks, and every two blocks meet.
    """
    held = candidates.withColumnRenamed("id", "node").join(sizes, "node")
    many = held.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("n_blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int").alias("own")
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")
    return lookup_join(held, many, "component", "inner").select("node", "component", own, other).select(
        "node", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def links(docs: DataFrame, sizes: DataFrame, rule: Rule, text: str = "text") -> DataFrame:
    """``(src, dst)``: verified links that join all nodes that any links join."""
    texts = possible_nodes(docs, sizes, rule, text)
    placed = places(connected_components(candidate_links(texts, rule)), sizes.select("node", "n_shingles"))
    placed = materialize(placed, path_join(run_dir(docs.sparkSession, "similar-texts"), "places"))
    placed = F.broadcast(placed) if fits_broadcast(placed) else placed
    place = ["component", "low", "high"]
    meeting = texts.join(placed, "node").select(*place, "node", "text")
    meeting = meeting.repartition(*place).sortWithinPartitions(*place, "node")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, nodes, sets = None, [], []

        def verified() -> pa.RecordBatch:
            found = np.array(verified_links(nodes, sets, rule), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["src", "dst"])

        for batch in (part for whole in batches for part in parts(whole)):
            rows = zip(*(batch.column(i).to_pylist() for i in range(4)), shingle_sets(*utf8(batch.column(4)), rule.size), strict=True)
            for *here, node, own in rows:
                if here != place:
                    yield verified()
                    place, nodes, sets = here, [], []
                if not nodes or node != nodes[-1]:
                    nodes.append(node)
                    sets.append(own)
        yield verified()

    return meeting.mapInArrow(run, "src long, dst long")


def similar_groups(docs: DataFrame, rule: Rule = Rule(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs``, without its text, with ``n_shingles`` and ``component_id``, the smallest id of the text's group."""
    docs = text_column(docs, text)
    folder = run_dir(docs.sparkSession, "similar-texts")
    sized = materialize(with_sets(docs, rule, text), path_join(folder, "sets"))
    nodes = sized.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.min(doc_id).alias("least"), F.first("n_shingles").alias("n_shingles"), F.first("n_counted").alias("n_counted"))
    joined = connected_components(links(docs, nodes.drop("least"), rule, text)).withColumnRenamed("id", "node")
    grouped = nodes.select("node", "least").join(materialize(joined, path_join(folder, "joined")).hint("merge"), "node", "left")
    grouped = materialize(grouped, path_join(folder, "grouped"))
    smallest = grouped.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("least").alias("component_id"))
    # There may be as many groups as documents: their labels are shuffled, never gathered in one place.
    labels = split_join(grouped, smallest.hint("merge"), "component").select("node", F.coalesce("component_id", "least").alias("component_id"))
    labels = materialize(labels, path_join(folder, "labels"))
    kept = [c for c in sized.columns if c.lower() != "component_id"]
    return split_join(sized.select(*kept), labels.hint("merge"), "node").withColumn("component_id", F.coalesce("component_id", doc_id)).drop("node", "n_counted")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of texts that share nine tenths of their runs of three words."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return similar_groups(docs, Rule(3, 90)).select("doc_id", "n_shingles", "component_id")
