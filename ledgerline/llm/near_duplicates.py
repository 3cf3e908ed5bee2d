"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles, and a document's sketch is its
``SKETCH`` least hashes. Documents that share a run of three neighbouring
sketch values meet in an inverted list. A run is far rarer than a single
value among texts that only share a passage, yet two sets with a
similarity of 0.8 miss each other with a probability of about 1e-5.
The union of two sketches estimates their similarity and drops most
false meetings, and about 1.4e-4 of the pairs at exactly 0.8; the exact
similarity of the full shingle sets decides.

Lists are never expanded into all pairs. Texts with equal sets are one
node. Every node of a list is first compared with the list's least node
only. After that, just the nodes of a list that are still in different
components are compared with each other, without those that have too many
shingles of their own to be similar to any other. Bitmaps of their shingles
bound what two nodes can share, so that texts are only read for pairs that
can be similar.

Most texts meet no other. They are left out as soon as the lists are known,
so that only the texts of nodes that met another one are shuffled.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.selection import maybe_listed, surely_unlisted
from ledgerline.llm.shingles import WordHashes, shingle_hashes, words
from ledgerline.llm.staging import staged

SKETCH = 32
RUN = 3
SALTS = 8  # parts into which the larger side of a list is split
BITS = 2048  # size of a node's bitmap of shingles
SIGN = np.uint64(1 << 63)


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    def sketch(batches):
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingle_hashes(words(text), width, hashes)
                rows.append(
                    (
                        hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                        len(found),
                        (found[:SKETCH] ^ SIGN).view(np.int64),
                    )
                )
            frame = pd.DataFrame(rows, columns=["content", "n", "sketch"])
            frame.insert(0, "doc_id", batch["doc_id"].array)
            yield frame

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        sketch,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, content binary, n long,"
        " sketch array<long>",
    )


def _runs():
    """Sorted hashes of all runs of neighbouring values in ``sketch``."""

    def of(length: int):
        starts = F.sequence(F.lit(1), F.size("sketch") - (length - 1))
        hashes = F.transform(starts, lambda i: F.xxhash64(F.slice("sketch", i, length)))
        return F.when(F.size("sketch") >= length, hashes).otherwise(F.array().cast("array<long>"))

    # Sets of up to five shingles may differ in the middle one.
    return F.array_sort(F.when(F.col("n") <= 5, F.array_union(of(RUN), of(2))).otherwise(F.array_distinct(of(RUN))))


def _plausible(threshold: int):
    """Whether sizes and sketches of two nodes allow a similarity of ``threshold`` percent."""
    union = F.slice(F.array_sort(F.array_union("a.sketch", "b.sketch")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect("a.sketch", "b.sketch"), union))
    # Four standard deviations of the estimate below the threshold.
    slack = 4 * (threshold / 100 * (1 - threshold / 100) / SKETCH) ** 0.5
    return (
        (F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * threshold)
        & (shared >= F.size(union) * (threshold / 100 - slack))
    )


def _verified(pairs: DataFrame, texts: DataFrame, width: int, threshold: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full shingle sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        hashes, found = WordHashes(), []
        for a, b in zip(left, right):
            x, y = (shingle_hashes(words(t), width, hashes) for t in (a, b))
            both = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * both >= threshold * (len(x) + len(y) - both) > 0)
        return pd.Series(found, dtype=bool)

    compared = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    texts = maybe_listed(texts, "doc_id", compared)
    return (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right")), "b")
        .filter(similar("left", "right"))
        .select("a", "b")
    )


def components(edges: DataFrame) -> DataFrame:
    """Least reachable node of every node in ``edges`` (``a``, ``b``): ``node``, ``label``.

    Each round replaces every edge by links to the least neighbour, which
    shortens paths by half or more and never gathers a node's neighbours.
    """
    links = staged(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .filter("a <> b")
        .distinct(),
        "links",
    )
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # Larger neighbours move to the least one, then smaller ones do.
        large = (
            both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.filter("least < a").select("a", F.col("least").alias("b")))
            .distinct()
        )
        low = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (
            large.join(low, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .filter("a <> b")
            .unionByName(low.select("a", F.col("least").alias("b")))
            .distinct()
        )
        after = staged(small, "links")
        # Done when every node has one link and no node is both linked and linked to.
        stars = after.groupBy("a").count().filter("count > 1").isEmpty()
        if stars and after.join(after.select(F.col("b").alias("a")), "a", "left_semi").isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("label"))
        links = after


def _mixed(lists: DataFrame) -> DataFrame:
    """The rows of those ``lists`` whose nodes have several labels, with the least label as ``first``."""
    found = lists.groupBy("run").agg(F.min("label").alias("first"), F.max("label").alias("last"))
    return lists.join(found.filter("first <> last").select("run", "first"), "run")


def _private_shingles(lists: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """How many shingles of a node (``node``, ``n``) no other node of the ``lists`` has: ``private``."""

    @F.pandas_udf("array<long>")
    def shingles(found: pd.Series) -> pd.Series:
        hashes = WordHashes()
        return pd.Series([shingle_hashes(words(t), width, hashes).view(np.int64) for t in found])

    nodes = lists.select("node", "n").distinct()
    texts = maybe_listed(texts, "doc_id", lists.select("node"))
    return (
        nodes.join(texts.withColumnRenamed("doc_id", "node"), "node")
        .select("node", "n", F.explode(shingles("text")).alias("shingle"))
        .groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("nodes"), F.min(F.struct("node", "n")).alias("owner"))
        .filter("nodes = 1")
        .groupBy("owner")
        .agg(F.count(F.lit(1)).alias("private"))
        .select("owner.*", "private")
    )


def _bitmaps(lists: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """For every node of the ``lists`` a bitmap of its shingles: ``node``, ``bits``."""

    @F.pandas_udf("array<long>")
    def bitmap(found: pd.Series) -> pd.Series:
        hashes, maps = WordHashes(), []
        for text in found:
            marked = np.zeros(BITS, bool)
            marked[shingle_hashes(words(text), width, hashes) % np.uint64(BITS)] = True
            maps.append(np.packbits(marked).view(np.int64))
        return pd.Series(maps)

    nodes = lists.select(F.col("node").alias("doc_id")).distinct()
    texts = maybe_listed(texts, "doc_id", nodes).join(nodes, "doc_id")
    return texts.select(F.col("doc_id").alias("node"), bitmap("text").alias("bits"))


def _may_share_enough(threshold: int):
    """Whether the bitmaps of two nodes allow the similarity. It never rules out a similar pair.

    Each bit that only one node has set stands for at least one shingle that
    the other lacks.
    """

    def lacking(own: str, other: str):
        only = F.zip_with(f"{own}.bits", f"{other}.bits", lambda x, y: F.bit_count(x.bitwiseAND(F.bitwise_not(y))))
        return F.aggregate(only, F.lit(0), lambda total, n: total + n)

    shared = F.least(F.col("a.n") - lacking("a", "b"), F.col("b.n") - lacking("b", "a"))
    return shared * 100 >= (F.col("a.n") + F.col("b.n") - shared) * threshold


def _open_pairs(
    lists: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, threshold: int
) -> DataFrame:
    """Pairs of a list that have different labels and may be similar, each pair once.

    A node shares at most its shingles that are not private. Those that
    cannot reach the threshold with any size in their list leave it first,
    such as the copies that were edited most.
    """
    private = _private_shingles(lists, texts, width)
    rows = lists.drop("first").join(private, ["node", "n"], "left").withColumn(
        "common", F.col("n") - F.coalesce("private", F.lit(0))
    )
    least = rows.groupBy("run").agg(F.min("n").alias("low"))
    union = F.greatest(F.col("n"), F.col("n") + F.col("low") - F.col("common"))
    able = rows.join(least, "run").filter(F.col("common") * 100 >= union * threshold)
    able = staged(_mixed(able.drop("low", "private")), "able-nodes")
    # Sketches and bitmaps are large, so only the nodes that are left get theirs.
    sketches = maybe_listed(nodes, "node", able.select("node")).withColumn("runs", _runs())
    bitmaps = _bitmaps(able, texts, width)
    able = staged(able.join(sketches, ["node", "n"]).join(bitmaps, "node"), "able-sketches")
    # One side leaves out the list's first component, usually by far the largest.
    spread = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    a = able.filter("label <> first").withColumn("salt", spread).alias("a")
    b = able.withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(SALTS)).cast("int")).alias("b")
    shared = F.least("a.common", "b.common")
    return a.join(
        b,
        (F.col("a.run") == F.col("b.run"))
        & (F.col("a.salt") == F.col("b.salt"))
        & (F.col("a.label") != F.col("b.label"))
        & ((F.col("b.label") == F.col("b.first")) | (F.col("a.node") > F.col("b.node")))
        & (shared * 100 >= (F.col("a.n") + F.col("b.n") - shared) * threshold)
        # Runs are sorted: of all lists with both nodes, only the first compares them.
        & (F.get(F.array_intersect("a.runs", "b.runs"), F.lit(0)) == F.col("a.run"))
        & _plausible(threshold)
        & _may_share_enough(threshold),
    ).select(F.greatest("a.node", "b.node").alias("a"), F.least("a.node", "b.node").alias("b"))


def near_duplicates(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``threshold`` percent.

    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (least id
    reachable over links) and ``kept`` (whether it is that document). Texts
    without words have no shingles and no links. Rows with one id count as
    one document; rows without an id are kept and not compared. Other
    columns of ``docs`` are ignored.
    """
    sketches = staged(_sketches(docs, width), "sketches")
    compared = sketches.filter("n > 0 AND doc_id IS NOT NULL")
    classes = staged(
        compared.groupBy("content").agg(
            F.min("doc_id").alias("node"),
            *(F.first(c).alias(c) for c in ("n", "sketch")),
        ),
        "classes",
    )
    every_list = classes.select("node", F.explode(_runs()).alias("run"))
    heads = staged(
        every_list.groupBy("run")
        .agg(F.min("node").alias("head"), F.max("node").alias("last"))
        .filter("head <> last")
        .select("run", "head"),
        "list-heads",
    )
    # Only lists with several nodes, and only those nodes and their texts, matter from here on.
    lists = staged(maybe_listed(every_list, "run", heads.select("run")).join(heads, "run"), "lists")
    met = staged(lists.select("node").distinct(), "met-nodes")
    nodes = staged(maybe_listed(classes.select("node", "n", "sketch"), "node", met).join(met, "node"), "nodes")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    texts = staged(
        maybe_listed(texts, "doc_id", met).join(met.withColumnRenamed("node", "doc_id"), "doc_id", "left_semi"),
        "met-texts",
    )

    hubs = lists.select(F.col("node").alias("a"), F.col("head").alias("b")).filter("a <> b").distinct()
    near_hubs = staged(
        hubs.join(nodes.alias("a"), F.col("a") == F.col("a.node"))
        .join(nodes.alias("b"), F.col("b") == F.col("b.node"))
        .filter(_plausible(threshold))
        .select("a", "b"),
        "hub-pairs",
    )
    linked = staged(_verified(near_hubs, texts, width, threshold), "hub-links")
    labels = components(linked)

    # Lists whose nodes are still in several components.
    labelled = lists.join(labels, "node", "left").select(
        "run", "node", F.coalesce("label", "node").alias("label")
    )
    open_lists = staged(_mixed(labelled).join(nodes.select("node", "n"), "node"), "open-lists")
    rest = _open_pairs(open_lists, nodes, texts, width, threshold).join(near_hubs, ["a", "b"], "left_anti")
    more = staged(_verified(staged(rest, "open-pairs"), texts, width, threshold), "open-links")

    # Ids of equal texts join through their class.
    members = compared.select("doc_id", "content").join(classes.select("content", "node"), "content")
    same = members.filter("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    final = components(linked.unionByName(more).unionByName(same))
    component = F.coalesce("label", "doc_id")
    return (
        sketches.select("doc_id", F.col("n").alias("n_shingles"))
        .join(final.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
    )


def one_per_group(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates and of each repeated id."""
    dropped = staged(near_duplicates(docs, **options).filter("NOT kept").select("doc_id"), "dropped")
    repeated = staged(
        docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").select("doc_id"),
        "repeated-ids",
    )
    # Most documents are neither dropped nor repeated and need no shuffle.
    special = dropped.unionByName(repeated)
    rest = maybe_listed(docs, "doc_id", special).join(dropped, "doc_id", "left_anti").select(*docs.columns)
    single = rest.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    several = rest.join(repeated, "doc_id", "left_semi").select(*docs.columns)
    return (
        surely_unlisted(docs, "doc_id", special)
        .unionByName(single)
        .unionByName(several.dropDuplicates(["doc_id"]))
    )
