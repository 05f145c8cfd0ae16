"""The prefix tree of conversations, with totals of every subtree.

Conversations that begin with the same turns share a path from the root, so a
tree node stands for one distinct sequence of turns. A node is named by hashes of
its turns, each taken with its position and combined by exclusive or, so running
totals over any split of a conversation name all its nodes and no conversation
has to fit in one task.

Totals come from tree contraction, in rounds of joins. *Rake* folds leaves into
their parents; *compress* takes every second node out of chains of only children
and keeps what it held on the link that remains. So a tree of any shape, even one
conversation with thousands of turns, shrinks to its root in few rounds. Going
back through the rounds then gives the nodes that were taken out their totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.graph import written
from tidemark.operators.ordered import row_index
from tidemark.sources.tables import read_table

TURNS_TOGETHER = 64      # turns of one conversation that are ordered in one task
MEMBERS_TOGETHER = 256   # consecutive conversation ids that are written into one row


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, place, x, y, size``: each turn's place in its conversation, hashes of its content and its text's bytes.

    Turns are ordered by ``turn``, nulls first, then by role and text. A null role or text is an empty one.
    """
    known = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).filter("conv_id is not null")
    spread = known.withColumn("bucket", F.coalesce(F.floor(F.col("turn") / TURNS_TOGETHER), F.lit(-1 << 62)))
    placed = row_index(spread, ["conv_id"], ["turn", "role", "text"], "bucket", out="place")
    return placed.select("conv_id", "place", F.xxhash64("role", "text").alias("x"), F.xxhash64("text", F.lit(1), "role").alias("y"),
                         F.octet_length("text").cast("long").alias("size"))


def keyed(place: Column) -> list[Column]:
    """Both hashes of a turn at a place of its conversation."""
    return [F.xxhash64(place, "x", "y").alias("x"), F.xxhash64("y", place, "x").alias("y")]


def continued(turns: DataFrame, shared: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, size, reach`` for each turn that a conversation has of its own.

    ``turns`` are numbered turns. ``shared`` has for each conversation how many of its own first turns are
    ``skipped``, and the node ``(x, y)``, ``depth`` and bytes (``reach``) from which it goes on instead.
    """
    start = shared.select("conv_id", "skipped", F.col("x").alias("x0"), F.col("y").alias("y0"), "depth", F.col("reach").alias("reach0"))
    own = turns.join(start, "conv_id").filter("place >= skipped").withColumn("place", F.col("place") - F.col("skipped") + F.col("depth"))
    own = own.select("conv_id", "place", *keyed(F.col("place")), "size", "x0", "y0", "reach0").withColumn("bucket", F.floor(F.col("place") / TURNS_TOGETHER))
    within = Window.partitionBy("conv_id", "bucket").orderBy("place")
    totals = own.groupBy("conv_id", "bucket").agg(F.bit_xor("x").alias("bx"), F.bit_xor("y").alias("by"), F.sum("size").alias("bsize"))
    earlier = Window.partitionBy("conv_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("conv_id", "bucket", *[F.coalesce(f(c).over(earlier), F.lit(0)).alias(c) for f, c in (
        (F.bit_xor, "bx"), (F.bit_xor, "by"), (F.sum, "bsize"))])
    running = own.select("*", F.bit_xor("x").over(within).alias("rx"), F.bit_xor("y").over(within).alias("ry"), F.sum("size").over(within).alias("rsize"))
    x, y = (F.col(f"{c}0").bitwiseXOR(F.col(f"b{c}")).bitwiseXOR(F.col(f"r{c}")) for c in "xy")
    return running.join(before, ["conv_id", "bucket"]).select(
        "conv_id", (F.col("place") + 1).alias("depth"), F.struct(x.alias("x"), y.alias("y")).alias("node"),
        F.struct(x.bitwiseXOR(F.col("x")).alias("x"), y.bitwiseXOR(F.col("y")).alias("y")).alias("parent"),
        "size", (F.col("reach0") + F.col("bsize") + F.col("rsize")).alias("reach"))


def subtree_totals(nodes: DataFrame, sums: list[str], least: str) -> DataFrame:
    """``node`` and, over its subtree, the total of each of ``sums`` and the minimum of ``least``.

    ``nodes`` has ``node, parent, depth`` and these columns; a root's parent is null, and depths grow by one
    from parent to child. Null is no value for ``least``.
    """
    both = [*sums, least]
    pick = {**dict.fromkeys(sums, F.sum), least: F.min}

    def merged(one: str, two: str) -> list[Column]:
        """Values of two records in one, where the second may be missing."""
        return [(F.col(f"{one}.{c}") + F.coalesce(F.col(f"{two}.{c}"), F.lit(0))).alias(c) for c in sums] + [
            F.least(f"{one}.{least}", f"{two}.{least}").alias(least)]

    nothing = F.struct(*[F.lit(0).cast("long").alias(c) for c in sums], F.lit(None).cast("long").alias(least))
    # own: what a node and all that was folded into it hold; link: what was taken out between it and its parent.
    open_nodes = written(nodes.select("node", "parent", "depth", F.struct(*[F.col(c).cast("long").alias(c) for c in both]).alias("own"),
                                      nothing.alias("link")), "open-nodes")
    levels = max(1, int(open_nodes.agg(F.max("depth")).first()[0] or 0).bit_length())
    finished, removed, turn = [], [], 0
    while not open_nodes.isEmpty():
        # Rake: nodes without children are final, and their parents take over what they hold.
        parents = open_nodes.filter("parent is not null").select(F.col("parent").alias("node")).distinct().withColumn("inner", F.lit(True))
        sorted_out = written(open_nodes.join(parents, "node", "left"), "sorted-nodes")
        leaves = sorted_out.filter("inner is null")
        finished.append(leaves.select("node", "own.*"))
        folded = leaves.filter("parent is not null").select("parent", F.struct(*merged("own", "link")).alias("given")).groupBy(
            F.col("parent").alias("node")).agg(F.struct(*[pick[c](f"given.{c}").alias(c) for c in both]).alias("given"))
        rest = written(sorted_out.filter("inner").drop("inner").join(folded, "node", "left").select(
            "node", "parent", "depth", F.struct(*merged("own", "given")).alias("own"), "link"), "inner-nodes")
        # Compress: of a chain of only children, those go whose depth has this round's bit.
        marked = F.col("depth").bitwiseAND(F.lit(1 << turn % levels)) > 0
        kids = rest.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("kids"), F.min("node").alias("kid"), F.first("link").alias("between"))
        chain = rest.filter("parent is not null").filter(marked).join(kids.filter("kids = 1"), "node")
        # Two neighbours can both be marked after earlier rounds; then the lower one goes and the upper one stays.
        lower = chain.select(F.col("node").alias("kid"))
        gone = written(chain.join(lower, "kid", "left_anti").select(
            "node", "kid", "parent", "own", "link", F.struct(*merged("own", "between")).alias("held")), "chain-nodes")
        removed.append((len(finished), gone))
        up = gone.select(F.col("kid").alias("node"), F.col("parent").alias("over"), F.struct(*merged("own", "link")).alias("passed"))
        kept = rest.join(gone.select("node"), "node", "left_anti").join(up, "node", "left")
        open_nodes = written(kept.select("node", F.coalesce("over", "parent").alias("parent"), "depth", "own",
                                         F.struct(*merged("link", "passed")).alias("link")), "open-nodes")
        turn += 1
    # Expand: a node's total is what it held, what was taken out below it, and its only child's total.
    for after, gone in reversed(removed):
        if not gone.isEmpty():
            below = reduce(DataFrame.unionByName, finished[after:]).select(F.col("node").alias("kid"), F.struct(*both).alias("total"))
            finished.append(written(gone.join(below, "kid").select("node", *merged("held", "total")), "totals"))
    return reduce(DataFrame.unionByName, finished) if finished else nodes.select("node", *both)


def digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256`` of the ids of the conversations that end at each node, in ascending order.

    A digest is made from its ids one after another, so a node's ids are read as a stream of rows that hold
    many each; a task keeps none of them.
    """
    rows = ends.groupBy("node", F.floor(F.col("conv_id") / MEMBERS_TOGETHER).alias("run")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(batch["x"].tolist(), batch["y"].tolist(), batch["ids"]):
                if (x, y) == node:
                    digest.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (x, y), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["x", "y", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["x", "y", "ends_sha256"])

    ordered = rows.select("node.x", "node.y", "run", "ids").repartition("x", "y").sortWithinPartitions("x", "y", "run")
    return ordered.select("x", "y", "ids").mapInPandas(digested, "x long, y long, ends_sha256 string").select(F.struct("x", "y").alias("node"), "ends_sha256")


def prefix_tree(turns: DataFrame, forks: DataFrame | None = None) -> DataFrame:
    """One row per tree node of the conversations in ``turns`` (``conv_id, turn, role, text``).

    ``forks`` (``conv_id, source_id, shared``) says that a conversation begins with the first ``shared`` turns of
    another one, all if that has fewer and none if it is absent, in place of as many turns of its own; the other
    one may not be a fork itself. A node is named by ``conv_id``, the smallest conversation that begins with its
    turns, and ``depth``, the number of turns. ``n_convs`` conversations begin with them, ``n_children`` nodes
    follow directly, ``n_leaves`` nodes without children lie at or below it. ``saved_tokens``: bytes of text that
    need no second encoding at or below the node when each is encoded once. ``ends_sha256``: digest of the
    comma-separated ids of the conversations that end there.

    Turns are ordered by ``turn``, nulls first, ties by role and text; repeated rows are turns of their own, null
    roles and texts are empty ones, and rows without ``conv_id`` are left out. An empty table gives no rows.
    """
    placed = written(numbered_turns(turns), "turns")
    all_convs = placed.select("conv_id").distinct()
    nothing = [F.lit(0).cast("long").alias(c) for c in ("x", "y", "depth", "reach")]
    starts = all_convs.select("conv_id", F.lit(0).cast("long").alias("skipped"), *nothing)
    if forks is not None:
        forks = forks.filter("source_id <> conv_id and shared > 0").select("conv_id", F.col("source_id").alias("source"), F.col("shared").cast("long").alias("shared"))
        sources = forks.groupBy(F.col("source").alias("conv_id")).agg(F.max("shared").alias("most"))
        heads = placed.join(sources, "conv_id").filter("place < most").drop("most")
        paths = continued(heads, heads.select("conv_id").distinct().select("conv_id", F.lit(0).alias("skipped"), *nothing))
        lengths = heads.groupBy(F.col("conv_id").alias("source")).agg(F.count("*").alias("length"))
        reached = forks.join(lengths, "source").withColumn("depth", F.least("shared", "length"))
        nodes = paths.select(F.col("conv_id").alias("source"), "depth", "node.x", "node.y", "reach")
        begun = reached.join(nodes, ["source", "depth"]).select("conv_id", *[F.col(c).alias(f"new_{c}") for c in ("x", "y", "depth", "reach")])
        starts = starts.join(forks.select("conv_id", "shared"), "conv_id", "left").join(begun, "conv_id", "left").select(
            "conv_id", F.coalesce("shared", "skipped").alias("skipped"), *[F.coalesce(f"new_{c}", c).alias(c) for c in ("x", "y", "depth", "reach")])
    starts = written(starts, "starts")
    own = written(continued(placed, starts), "own-turns")
    last = own.groupBy("conv_id").agg(F.max_by(F.struct("node", "reach"), "depth").alias("last"))
    ends = written(starts.join(last, "conv_id", "left").select(
        "conv_id", F.coalesce("last.node", F.struct("x", "y")).alias("node"), F.coalesce("last.reach", "reach").alias("reach")), "ends")
    root = starts.limit(1).select(F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y")).alias("node"),
                                  F.lit(None).cast(own.schema["parent"].dataType).alias("parent"), *[F.lit(0).cast("long").alias(c) for c in ("depth", "size", "reach")])
    nodes = own.groupBy("node").agg(*[F.first(c).alias(c) for c in ("parent", "depth", "size", "reach")]).unionByName(root)
    kids = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    ended = ends.groupBy("node").agg(F.count("*").alias("ended"), F.min("conv_id").alias("least"), F.sum("reach").alias("ends_reach"))
    zero = F.lit(0).cast("long")
    nodes = written(nodes.join(kids, "node", "left").join(ended, "node", "left").select(
        "node", "parent", "depth", "size", "reach", F.coalesce("n_children", zero).alias("n_children"), "least",
        F.coalesce("ended", zero).alias("ended"), F.coalesce("ends_reach", zero).alias("ends_reach"), F.col("n_children").isNull().cast("long").alias("leaf")), "nodes")
    totals = written(subtree_totals(nodes.withColumn("bytes", F.col("size")), ["ended", "leaf", "bytes", "ends_reach"], "least").select(
        "node", F.col("least").alias("conv"), F.col("ended").alias("n_convs"), F.col("leaf").alias("n_leaves"), "bytes", F.col("ends_reach").alias("all_reach")), "totals")
    # Each conversation that ends below a node passes all texts from the node on: what it reaches less what lies above.
    saved = F.col("all_reach") - F.col("n_convs") * (F.col("reach") - F.col("size")) - F.col("bytes")
    above = totals.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"))
    return nodes.join(totals, "node").join(above, "parent", "left").join(digests(ends), "node", "left").select(
        F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", saved.alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def query(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix tree of all conversations, of each five the later ones going on from the first one's opening turns."""
    turns = read_table(spark, folder, "conversations")
    conv = F.col("conv_id")
    forks = turns.select("conv_id").distinct().select(
        "conv_id", (conv - conv % 5).alias("source_id"), (F.crc32(conv.cast("string")) % 9).alias("shared"))
    return prefix_tree(turns, forks)
