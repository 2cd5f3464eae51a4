"""Merkle manifest of a data set: one root that vouches for every row, and a proof for each row.

Rows become leaves; the leaves of each group form a tree, and the group roots
form one more tree.  Levels are built by equijoins of the nodes with their
computed sibling indices, then the first node of every run emits the parent.
Proofs travel the other way, from the root to the leaves.  No task ever holds a
whole group: leaves get their place from a range partitioning, and every join
key has at most ``arity`` rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refundlens.sources.storage import new_attempt, shared_dir

#: Nodes under one parent.
ARITY = 3


def digest(*parts: Column | str) -> Column:
    """Lower-case hexadecimal SHA-256 of the concatenated parts; hexadecimal digests count as text."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def field(value: Column | str) -> Column:
    """A value as ``length:value`` (length in UTF-8 bytes), null as ``-``, so that no two rows read alike."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(*columns: Column | str) -> Column:
    """Digest of one row."""
    return digest(*(field(c) for c in columns))


def _write(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back.

    A checkpoint would carry along what the planner has inferred about the
    columns.  That doubles with every level and fills the driver's memory.
    """
    spark = df.sparkSession
    path = new_attempt(f"{shared_dir(spark)}/merkle")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _number(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their index ``i`` within ``grp`` by ``order``, and the size ``n`` of the group.

    The sort is global, so a group of any size spreads over many tasks.
    """
    placed = _write(nodes.repartitionByRange("grp", *order).sortWithinPartitions("grp", *order)
                    .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)))
    runs = placed.groupBy("grp", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    group = Window.partitionBy("grp")
    earlier = F.sum("rows").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("grp", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(group).alias("n"))
    return placed.join(runs, ["grp", "part"]).withColumn("i", F.col("at") + F.col("shift")).drop("at", "part", "shift")


@dataclass
class Forest:
    """A tree for each ``grp``.

    ``leaves`` are numbered by ``i`` within ``grp``.  ``levels`` lists from the
    leaves up what stands ``before`` and ``after`` each node in its run.
    ``tops`` has the last ``node`` of each group and its ``level``.
    """

    leaves: DataFrame
    levels: list[DataFrame]
    tops: DataFrame


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """``nodes`` with the digests of the other nodes of their run, found at computed indices by one equijoin for each offset."""
    slot = F.col("i") % arity
    others = nodes.select("grp", F.col("i").alias("sibling"), "node")
    found = []
    for offset in range(1, arity):
        at = (slot + offset) % arity
        nodes = (nodes.withColumn("sibling", F.col("i") - slot + at)
                 .join(others.withColumnRenamed("node", f"other{offset}"), ["grp", "sibling"], "left").drop("sibling"))
        found.append(F.struct(at.alias("at"), F.col(f"other{offset}").alias("node")))
    run = F.array_sort(F.filter(F.array(*found), lambda x: x["node"].isNotNull()))

    def side(wanted) -> Column:
        return F.array_join(F.transform(F.filter(run, wanted), lambda x: x["node"]), "")

    return nodes.select("grp", "i", "n", "node", side(lambda x: x["at"] < slot).alias("before"), side(lambda x: x["at"] > slot).alias("after"))


def grow(leaves: DataFrame, order: list[str], arity: int = ARITY) -> Forest:
    """Build the trees over ``leaves`` (``grp``, not null; ``node``, the digest; ``row``, a struct), ordered by ``order``."""
    leaves = _write(_number(leaves, order))
    nodes = leaves.select("grp", "i", "n", "node")
    largest = nodes.agg(F.max("n")).first()[0] or 0
    levels, tops = [], nodes.where("n = 1").select("grp", "node", F.lit(0).alias("level"))
    while largest > 1:
        level = _write(_with_siblings(nodes.where("n > 1"), arity))
        levels.append(level)
        nodes = (level.where(F.col("i") % arity == 0)
                 .select("grp", F.floor(F.col("i") / arity).alias("i"), F.ceil(F.col("n") / arity).alias("n"), digest("node", "after").alias("node")))
        tops = tops.union(nodes.where("n = 1").select("grp", "node", F.lit(len(levels))))
        largest = -(-largest // arity)
    return Forest(leaves, levels, _write(tops))


def _descend(forest: Forest, starts: DataFrame, arity: int) -> DataFrame:
    """Carry the ``path`` and other columns of ``starts`` (one row for each top, with its ``level``) down to the leaves.

    Every level but the lowest is written before the next one reads it, which keeps the plans as small as one join.
    """
    carried = [c for c in starts.columns if c not in ("grp", "level", "path")]

    def tops(level: int) -> DataFrame:
        return starts.where(F.col("level") == level).select("grp", F.lit(0).cast("long").alias("i"), *carried, "path")

    paths = tops(len(forest.levels))
    for height in reversed(range(len(forest.levels))):
        nodes = forest.levels[height].withColumn("parent", F.floor(F.col("i") / arity))
        below = nodes.join(_write(paths).withColumnRenamed("i", "parent"), ["grp", "parent"])
        paths = below.select("grp", "i", *carried, F.concat(F.array(F.struct("before", "after")), "path").alias("path")).union(tops(height))
    return paths


def prove(leaves: DataFrame, order: list[str], arity: int = ARITY) -> DataFrame:
    """``leaves`` (``grp``: its group as text or null, ``node``: its digest, other columns) with ``subroot``, ``root`` and ``path``.

    Leaves of a group are ordered by ``order`` and then by digest, groups bytewise with null first.  Every ``arity``
    consecutive nodes, fewer at the end, become the digest of their digests until one is left; a lone leaf is its own
    subroot.  ``path`` lists from the leaf to the root what stands before and after the node in its run.  Rows that
    repeat another one are leaves of their own.  An empty table gives an empty result.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in leaves.columns if c != "grp"))
    named = leaves.select(F.coalesce(F.concat(F.lit("="), "grp"), F.lit("")).alias("grp"), "node", row.alias("row"))
    trees = grow(named, [*(f"row.`{c}`" for c in order), "node"], arity)
    crown = grow(trees.tops.select(F.lit("").alias("grp"), "node", F.struct("grp", "level").alias("row")), ["row.grp"], arity)
    start = crown.tops.select("grp", "level", F.col("node").alias("root"), F.array().cast("array<struct<before: string, after: string>>").alias("path"))
    subroots = crown.leaves.select("i", "row.grp", "row.level", F.col("node").alias("subroot"))
    starts = _write(_descend(crown, start, arity).drop("grp").join(subroots, "i").drop("i"))
    return trees.leaves.join(_descend(trees, starts, arity), ["grp", "i"]).select("row.*", "subroot", "root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Manifest of the documents, with the check of a copy whose line breaks were lost in every other document.

    Returns for every document its leaf, the roots, a digest of its proof, the root that the damaged copy folds to
    and whether that equals the manifest's root.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rest = ("doc_id", "source", "lang", "n_chars")
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    changed = damaged & F.contains("text", F.lit("\n"))
    copy = leaf(*rest, F.replace("text", F.lit("\n"), F.lit("")))
    leaves = docs.select("doc_id", F.col("source").cast("string").alias("grp"), leaf(*rest, "text").alias("node"), F.when(changed, copy).alias("copy"))
    proved = prove(leaves, ["doc_id"])
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return (proved.withColumn("folded_root", fold(F.coalesce("copy", "node"), F.col("path")))
            .select("doc_id", F.col("node").alias("leaf"), "subroot", "root", digest(siblings).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
