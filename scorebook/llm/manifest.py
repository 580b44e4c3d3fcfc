"""A Merkle manifest of a document table: one digest for the table, and a proof for every row.

Rows are leaves. Those of a source form a tree in order of ``doc_id``, ``FANOUT``
nodes under each parent, and the roots of the sources form one more tree in order
of source. A node is stored under its digest with the digests of its children, so
equal parts of two manifests are the same records.

A proof holds the digests beside the way from a leaf to the root. Requests go down
from the root together: the digits of a leaf's rank in base ``FANOUT`` say which
child to follow, the other children join the way, and at the end its segments are
turned round. Requests below one node share its lookup, so no node is a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from scorebook.llm.storage import read, written
from scorebook.operators.sequence import number_rows

FANOUT = 16
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 over the fields of a row, each led by its length in bytes; ``changed`` replaces fields."""
    def spelled(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[spelled(changed.get(name, F.col(name))) for name in LEAF_FIELDS]), 256)


def ranked_leaves(documents: DataFrame, also: dict[str, Column] | None = None) -> DataFrame:
    """(tree, size, rank, doc_id, leaf) of every row, with the columns ``also`` names.

    ``tree`` counts sources from 0, null first, then by their UTF-8 bytes; ``rank``
    counts the rows of a source, ``size`` in all, from 0 by doc_id, null first, and
    then by digest.
    """
    leaves = documents.select("source", "doc_id", leaf_digest().alias("leaf"),
                              *[value.alias(name) for name, value in (also or {}).items()])
    placed = number_rows(written(leaves, "leaves"), [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(),
                                                     "leaf"], name="place", start=0)
    sources = placed.groupBy("source").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    trees = number_rows(sources, ["first"], name="tree", start=0).withColumnRenamed("source", "_source")
    return written(placed.join(trees, F.col("source").eqNullSafe(F.col("_source")))
                   .select("tree", "size", (F.col("place") - F.col("first")).alias("rank"), "doc_id", "leaf", *(also or {})),
                   "ranked-leaves")


def _build(nodes: DataFrame, records: list[DataFrame]) -> DataFrame:
    """(tree, digest, height) of each tree's root over ``nodes`` (tree, size, rank, digest); adds its inner nodes to ``records``."""
    level = nodes
    roots = level.where("size = 1").select("tree", "digest", F.lit(0).alias("height"))
    largest, height = nodes.agg(F.max("size")).first()[0] or 0, 0
    while largest > 1:
        height += 1
        level = written(
            level.where("size > 1").groupBy("tree", F.floor(F.col("rank") / FANOUT).alias("rank"),
                                            F.ceil(F.col("size") / FANOUT).alias("size"))
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "digest"))), lambda n: n["digest"]).alias("children"))
            .withColumn("digest", F.sha2(F.array_join("children", ""), 256)), f"nodes-{height}")
        records.append(level.select("digest", "children"))
        roots = roots.unionByName(level.where("size = 1").select("tree", "digest", F.lit(height).alias("height")))
        largest = -(-largest // FANOUT)
    return roots


class Manifest:
    """A stored manifest.

    ``records`` maps the digest of each inner node to the digests of its children,
    ``sources`` has the root and height of each source's tree, and ``root`` and
    ``height`` are those of the whole (null and 0 without leaves).
    """

    def __init__(self, leaves: DataFrame):
        records: list[DataFrame] = []
        self.sources = written(_build(leaves.select("tree", "size", "rank", F.col("leaf").alias("digest")), records), "subroots")
        subroots = self.sources.select(F.lit(0).alias("tree"), F.lit(self.sources.count()).alias("size"),
                                       F.col("tree").alias("rank"), "digest")
        top = _build(subroots, records).first()
        self.root, self.height = (top.digest, top.height) if top else (None, 0)
        found = leaves.sparkSession.createDataFrame([], "digest string, children array<string>")
        for record in records:
            found = found.unionByName(record)
        self.records = written(found.dropDuplicates(["digest"]), "records")  # equal parts have equal records

    def _descend(self, nodes: DataFrame, height: int, stop: int, wanted: DataFrame) -> DataFrame:
        """Go down from ``nodes`` (tree, rank, digest, height, path, subroot) to those of height ``stop`` or less.

        ``height`` is the largest of theirs; ``wanted`` (tree, rank) are the requested
        leaves. Each step follows every requested way and adds a segment to its path.
        """
        while height > stop:
            height -= 1
            ways = wanted.select("tree", F.floor(F.col("rank") / FANOUT ** height).alias("rank")).distinct()
            children = (nodes.where(F.col("height") == height + 1).join(self.records, "digest")
                        .select("*", F.posexplode("children").alias("digit", "child"))
                        .select("tree", (F.col("rank") * FANOUT + F.col("digit")).alias("rank"),
                                F.col("child").alias("digest"), F.lit(height).alias("height"),
                                _longer("path", F.col("children"), F.col("digit")).alias("path"), "subroot")
                        .join(ways, ["tree", "rank"], "left_semi"))
            nodes = written(children.unionByName(nodes.where(F.col("height") <= height)), "ways")
        return nodes

    def proofs(self, requests: DataFrame) -> DataFrame:
        """``requests`` (tree, rank and any other columns) with ``subroot``, ``root`` and ``path``.

        ``path`` leads from the leaf to the root; each segment has the digests
        ``before`` and ``after`` the way's own node, joined.
        """
        first = F.lit(0).cast("long")
        whole = requests.sparkSession.createDataFrame(
            [(0, 0, self.root, self.height, [], None)] if self.root else [],
            "tree long, rank long, digest string, height int, path array<struct<before:string,after:string>>, subroot string")
        trees = self._descend(whole, self.height, 0, requests.select(first.alias("tree"), F.col("tree").alias("rank")).distinct())
        roots = (self.sources.join(trees.select(F.col("rank").alias("tree"), "path"), "tree")
                 .select("tree", first.alias("rank"), "digest", "height", "path", F.col("digest").alias("subroot")))
        tallest = self.sources.agg(F.max("height")).first()[0] or 0
        parents = (self._descend(roots, tallest, 1, requests).join(self.records, "digest", "left")
                   .select("tree", F.col("rank").alias("_parent"), "subroot", "height", "path", "children"))
        # the last step joins the requests themselves, so that long paths are not shuffled for every leaf
        path = F.when(F.col("height") == 0, F.col("path")).otherwise(_longer("path", F.col("children"), F.col("rank") % FANOUT))
        return (requests.withColumn("_parent", F.floor(F.col("rank") / FANOUT)).join(parents, ["tree", "_parent"])
                .select(*requests.columns, "subroot", F.lit(self.root).alias("root"), F.reverse(path).alias("path")))


def _longer(path: str, children: Column, digit: Column) -> Column:
    """The path with one more segment: the children before and after the one at ``digit``."""
    digit = digit.cast("int")
    segment = F.struct(F.array_join(F.slice(children, F.lit(1), digit), "").alias("before"),
                       F.array_join(F.slice(children, digit + 2, F.lit(FANOUT)), "").alias("after"))
    return F.concat(F.col(path), F.array(segment))


def folded(leaf: Column, path: str = "path") -> Column:
    """The root that follows from a leaf and the digests beside its way."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def proof_digest(path: str = "path") -> Column:
    """SHA-256 over all digests of a path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Every document's leaf and proof, and whether the proof still holds after a change to every fifth text.

    The change lower-cases A-Z, so a text without capitals passes. Rows that repeat
    have leaves of their own; null fields differ from empty ones; no rows give none.
    """
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    changed = F.when(tampered, leaf_digest(text=F.translate("text", _UPPER, _LOWER)))
    leaves = ranked_leaves(read(spark, root, "documents"), {"changed": changed})
    proofs = Manifest(leaves).proofs(leaves)
    return (proofs.withColumn("folded_root", folded(F.coalesce("changed", "leaf")))
            .select("doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
