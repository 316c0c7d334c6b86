"""The trie of conversation beginnings, and what sharing them would save.

Conversations that begin with the same turns share the nodes of these turns. What
lies below a node is found by the Euler tour of the trie: every node has an arc that
enters it and one that leaves it, and the arcs are linked in the order of a walk
around the tree. Sums along this list, taken where a node is entered and where it is
left, differ by the sum over its subtree.

A node belongs to the conversation with the smallest id of those that pass through
it, so the nodes of one conversation form a path downwards. Arcs that follow each
other on a path are one element of the list: first all that enter its nodes, then,
after every path that hangs from it, those that leave nodes up to the next one.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.list_ranking import list_sums
from quarry.session import ensure_checkpoint_dir

ROOT = bytes(16)
#: Conversation ids are joined to texts of at most 2 ** ID_BITS ids before they are hashed in order.
ID_BITS = 12


def turns(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of each conversation in order: ``conv_id``, ``n`` from 1, ``content``
    (a digest of role and text) and ``size`` (bytes of the text).

    Every conversation begins with a row 0 that has no content. A turn without a
    number comes first; turns of the same number follow each other by role and
    beginning of the text. A null role or text is empty. Rows without a
    conversation id belong to none and are left out.
    """
    said = conversations.where(F.col(key).isNotNull()).select(
        F.col(key).cast("bigint").alias("conv_id"), F.col(turn).alias("turn"),
        *(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))))
    digest = F.sha2(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text"), 256)
    said = said.select("conv_id", "turn", "role", F.substring("text", 1, 32).alias("begin"),
                       F.unhex(F.substring(digest, 1, 32)).alias("content"), F.octet_length("text").cast("bigint").alias("size"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "begin", "content")
    n = F.row_number().over(order)
    numbered = said.select("conv_id", n.alias("n"), "content", "size")
    numbered = numbered.withColumn("n", F.explode(F.when(F.col("n") == 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array("n"))))
    return numbered.select("conv_id", "n", *(F.when(F.col("n") > 0, F.col(c)).alias(c) for c in ("content", "size")))


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each turn the digest of all turns up to it, and that of those before."""
    node = ROOT
    for batch in batches:
        nodes, parents = [], []
        for depth, content in zip(batch.column("depth").to_pylist(), batch.column("content").to_pylist()):
            parent, node = (node, hashlib.blake2b(node + content, digest_size=16).digest()) if depth else (None, ROOT)
            nodes.append(node)
            parents.append(parent)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("conv_id", "depth", "size", "last")), pa.array(nodes, pa.binary()), pa.array(parents, pa.binary())],
            names=["conv_id", "depth", "size", "last", "node", "parent"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node of its ids, which come in order and in several texts."""
    rows = ((node, ids) for batch in batches for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()))
    made = []
    for node, parts in groupby(rows, key=lambda row: row[0]):
        digest = hashlib.sha256(next(parts)[1].encode())
        for _, ids in parts:
            digest.update(b"," + ids.encode())
        made.append((node, digest.hexdigest()))
        if len(made) == 10_000:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*made))), names=["node", "ends_sha256"])
            made = []
    if made:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*made))), names=["node", "ends_sha256"])


def _nodes(said: DataFrame) -> DataFrame:
    """One row per node: its digest and its parent's, ``depth``, ``conv_id`` (its
    smallest member), ``n_convs``, ``saved`` tokens and the digest of the conversations that end there."""
    order = Window.partitionBy("conv_id").orderBy("n")
    prefixes = (said.select("conv_id", (F.row_number().over(order) - 1).cast("bigint").alias("depth"), "content",
                            F.coalesce("size", F.lit(0)).alias("size"), F.lead("n").over(order).isNull().alias("last"))
                .sortWithinPartitions("conv_id", "depth")
                .mapInArrow(_prefixes, "conv_id bigint, depth bigint, size bigint, last boolean, node binary, parent binary").checkpoint())
    ends = (prefixes.where("last").groupBy("node", F.shiftright("conv_id", ID_BITS).alias("part"))
            .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
            .repartition("node").sortWithinPartitions("node", "part").mapInArrow(_digests, "node binary, ends_sha256 string"))
    return (prefixes.groupBy("node", "parent", "depth", "size").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
            .join(ends, "node", "left")
            .select("node", "parent", "depth", "conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")).checkpoint())


def _paths(nodes: DataFrame) -> DataFrame:
    """The nodes of each conversation as one path from ``top`` to ``bottom``, and
    the conversation ``above`` whose path it hangs from."""
    ends = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max("depth").alias("bottom"), F.sum("saved").alias("saved"),
                                        F.min_by("parent", "depth").alias("parent"))
    owners = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    return ends.join(owners, "parent", "left").drop("parent").checkpoint()


def prefix_trie(said: DataFrame) -> DataFrame:
    """The nodes of the trie of all conversations, from what ``turns`` returns.

    One row per node: ``conv_id``, the smallest of its members (the conversations
    that begin with its turns); ``depth``, its number of turns, 0 for the root;
    ``parent_conv_id``; ``n_convs``, its members; ``n_children``; ``n_leaves``, the
    childless nodes of its subtree, itself included; ``saved_tokens``, the bytes
    of text that need no repetition if each node of the subtree is processed
    once; ``ends_sha256``, a digest of the members that end here, by ascending
    id; ``entered`` and ``left``, the places of its two arcs in the tour, between
    which lie those of its subtree. Without conversations there are no nodes. Ids
    must lie within 62 bits.
    """
    ensure_checkpoint_dir(said.sparkSession)
    nodes = _nodes(said)
    paths = _paths(nodes)
    n_arcs, n_buckets = 2 * nodes.count(), 1 + math.isqrt(paths.count())

    # Paths that hang from one node are linked in buckets, so that no task meets all of a very common beginning.
    hanging = paths.where("above IS NOT NULL").select(
        "above", (F.col("top") - 1).alias("depth"), F.pmod(F.xxhash64("conv_id"), F.lit(n_buckets)).alias("bucket"), "conv_id")
    bucket = Window.partitionBy("above", "depth", "bucket").orderBy("conv_id")
    upwards = Window.partitionBy("above").orderBy(F.desc("depth"), "bucket")
    buckets = (hanging.groupBy("above", "depth", "bucket")
               .agg(F.min("conv_id").alias("first"), F.max("conv_id").alias("last"), F.count(F.lit(1)).alias("n"))
               .select("above", "depth", "first", "last", "n", F.lag("depth").over(upwards).alias("deeper"),
                       F.lead("depth").over(upwards).alias("higher"), F.lead("first").over(upwards).alias("following")).checkpoint())
    hung = buckets.groupBy(F.col("above").alias("conv_id")).agg(
        F.max(F.when(F.col("deeper").isNull(), F.col("first"))).alias("first"), F.max("depth").alias("lowest"),
        F.max(F.when(F.col("higher").isNull(), F.col("last"))).alias("last"), F.min("depth").alias("highest"))
    paths = paths.join(hung, "conv_id", "left")

    def enter(conversation: str):
        return F.col(conversation) * 2

    def leave(conversation: str):
        return F.col(conversation) * 2 + 1

    def element(id, next, arcs, leaves=F.lit(0), saved=F.lit(0)) -> list:
        return [x.cast("bigint").alias(name) for x, name in ((id, "id"), (next, "next"), (arcs, "arcs"), (leaves, "leaves"), (saved, "saved"))]

    length = F.col("bottom") - F.col("top") + 1
    childless = F.col("lowest").isNull() | (F.col("lowest") < F.col("bottom"))
    tour = [
        paths.select(element(enter("conv_id"), F.coalesce(enter("first"), leave("conv_id")),
                             length + F.coalesce(F.col("bottom") - F.col("lowest"), length), childless.cast("int"), F.col("saved"))),
        paths.where("last IS NOT NULL").select(element(leave("last"), leave("conv_id"), F.col("highest") - F.col("top") + 1)),
        paths.where("above IS NULL").select(element(leave("conv_id"), F.lit(None), F.lit(0))),
        buckets.where("following IS NOT NULL").select(element(leave("last"), enter("following"), F.col("depth") - F.col("higher"))),
        hanging.select("conv_id", F.lead("conv_id").over(bucket).alias("following")).where("following IS NOT NULL")
               .select(element(leave("conv_id"), enter("following"), F.lit(0))),
    ]
    links = tour[0]
    for part in tour[1:]:
        links = links.union(part)
    sums = list_sums(links, ["arcs", "leaves", "saved"])

    def sums_at(name: str) -> DataFrame:
        return sums.select("id", F.struct("arcs", "leaves", "saved").alias(name))

    # Where the walk comes back from the last path that hangs from a node.
    level = (buckets.groupBy(F.col("above").alias("conv_id"), "depth")
             .agg(F.sum("n").alias("n_hanging"), F.max(F.when(F.col("higher").isNull() | (F.col("higher") < F.col("depth")), F.col("last"))).alias("last"))
             .withColumn("id", leave("last")).join(sums_at("back"), "id")
             .select("conv_id", "depth", "n_hanging", F.struct("depth", "back.*").alias("back")))
    begun = (paths.select("conv_id", "top", "bottom", "above", F.col("saved").alias("path_saved"), enter("conv_id").alias("id"))
             .join(sums_at("begin"), "id").drop("id"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    placed = (nodes.join(level, ["conv_id", "depth"], "left").join(begun, "conv_id")
              .withColumns({"back": F.last("back", ignorenulls=True).over(below), "own": F.sum("saved").over(below)}))
    under = F.col("back").isNotNull()
    entered = n_arcs - F.col("begin.arcs") + F.col("depth") - F.col("top")
    return placed.select(
        "conv_id", "depth", F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("above")).alias("parent_conv_id"), "n_convs",
        (F.coalesce("n_hanging", F.lit(0)) + (F.col("depth") < F.col("bottom")).cast("bigint")).alias("n_children"),
        F.when(under, F.col("begin.leaves") - F.col("back.leaves")).otherwise(1).cast("bigint").alias("n_leaves"),
        F.when(under, F.col("begin.saved") - F.col("back.saved") - F.col("path_saved") + F.col("own")).otherwise(F.col("own")).alias("saved_tokens"),
        "ends_sha256", entered.alias("entered"),
        F.when(under, n_arcs - F.col("back.arcs") + F.col("back.depth") - F.col("depth"))
         .otherwise(entered + 1 + 2 * (F.col("bottom") - F.col("depth"))).alias("left"))
