"""A Merkle manifest of a table: any row can be checked against one root digest.

Every row is a leaf. Within each group the leaves stand in key order, and runs
of eight nodes become the digest of their concatenated digests until one node
is left, the group's subroot. The subroots form the top tree in the same way.

Inner nodes are stored as rows that name their parent, their place under it and
their children's digests. To check rows, a recursive query climbs from every
leaf to the root: each step finds the parent's row, appends the siblings to the
proof and folds the digest with them. The leaves of one run have all siblings
above the run in common, so they climb in one row that holds a digest for each
of them. A row that was changed since the manifest was built ends at another root.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions.columns import attach_one_row
from casebook.functions.sequence import numbered
from casebook.llm.tables import stored

FAN = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


class Manifest(NamedTuple):
    """``leaves`` with their place (tree, pos, width), inner ``nodes``, and the ``groups`` (tree, subroot, root)."""

    leaves: DataFrame
    nodes: DataFrame
    groups: DataFrame


def row_digest(*fields: str | Column) -> Column:
    """SHA-256 (hex) of the fields, each as its UTF-8 length, a colon and the value, or ``-`` for null."""

    def framed(field: str | Column) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)), 256)


def _linked(nodes: DataFrame, level: int, groups: int) -> DataFrame:
    """``nodes`` of one level with the name of their ``parent`` and their ``slot`` under it; the root has none.

    A group's last node hangs in the top tree (number 0), at the group's place.
    """
    last, up = F.col("width") == 1, F.lit(level + 1)
    within = F.concat_ws("/", "tree", up, F.expr(f"pos DIV {FAN}"))
    on_top = F.when((F.col("tree") > 0) & F.lit(groups > 1), F.concat_ws("/", F.lit(0), F.lit(1), F.expr(f"(tree - 1) DIV {FAN}")))
    return nodes.withColumn("parent", F.when(last, on_top).otherwise(within)).withColumn(
        "slot", F.pmod(F.when(last, F.col("tree") - 1).otherwise(F.col("pos")), F.lit(FAN)).cast("int")
    )


def _levels(leaves: DataFrame, widest: int, groups: int) -> list[DataFrame]:
    """The stored inner nodes of the trees over ``leaves`` (tree, pos, digest, width), lowest level first."""
    built, below = [], leaves
    while widest > 1:
        level = len(built) + 1
        children = F.transform(F.array_sort(F.collect_list(F.struct("pos", "digest"))), lambda x: x["digest"])
        nodes = (
            below.filter("width > 1")
            .groupBy("tree", F.expr(f"pos DIV {FAN}").alias("pos"), F.expr(f"(width + {FAN - 1}) DIV {FAN}").alias("width"))
            .agg(children.alias("children"))
            .withColumn("digest", F.sha2(F.array_join("children", ""), 256))
            .withColumn("level", F.lit(level))
            .withColumn("node", F.concat_ws("/", "tree", "level", "pos"))
        )
        below = stored(_linked(nodes, level, groups), f"manifest-level-{level}")
        built.append(below)
        widest = -(-widest // FAN)
    return built


def build_manifest(leaves: DataFrame, group: str = "lang", key: str = "doc_id") -> Manifest:
    """The manifest of ``leaves``, a stored table with the columns ``group``, ``key`` and ``leaf`` (a digest).

    Other columns of ``leaves`` stay. A null group is a group of its own and comes
    first; null keys come first in their group, and rows with equal keys stand in
    the order of their digests. Without rows all parts are empty. Nothing but the number of groups and the size of the
    largest one reaches Spark's driver.
    """
    ranged = stored(leaves.repartitionByRange(group, key, "leaf").withColumn("_run", F.spark_partition_id()), "manifest-order")
    sizes = ranged.groupBy(F.col(group).alias("_group")).agg(F.count("*").alias("width"))
    # One row per group, so one task may number them.
    trees = stored(sizes.withColumn("tree", F.row_number().over(Window.orderBy(F.asc_nulls_first("_group"))).cast("long")), "manifest-groups")
    groups, widest = trees.agg(F.count("*"), F.coalesce(F.max("width"), F.lit(0))).first()
    planted = ranged.join(trees, ranged[group].eqNullSafe(trees["_group"])).drop("_group")
    placed = numbered(planted, ["tree"], "_run", [key, "leaf"], "_place")
    placed = stored(placed.withColumn("pos", F.col("_place") - 1).drop("_place", "_run"), "manifest-leaves")
    digests = placed.select("tree", "pos", "width", F.col("leaf").alias("digest"))
    inner = _levels(digests, widest, groups)
    tops = reduce(DataFrame.unionByName, [x.select("tree", "width", "digest") for x in [digests, *inner]]).filter("width = 1")
    tops = stored(tops.select("tree", F.col("digest").alias("subroot")), "manifest-subroots")
    heads = tops.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("pos"), F.lit(groups).cast("long").alias("width"), F.col("subroot").alias("digest"))
    upper = _levels(heads, groups, groups)
    root = (upper or [heads])[-1].select(F.col("digest").alias("root"))
    nodes = [x.select("tree", "level", "node", "parent", "slot", "children") for x in inner + upper]
    empty = leaves.sparkSession.createDataFrame([], "tree long, level int, node string, parent string, slot int, children array<string>")
    return Manifest(placed, reduce(DataFrame.unionByName, nodes, empty), attach_one_row(tops, root))


CLIMB_SQL = """
WITH RECURSIVE climb (tree, run, parent, slot, folded, proof) AS (
  SELECT tree, run, parent, slot, folded, CAST('' AS BINARY) FROM {start}
  UNION ALL
  SELECT c.tree, c.run, n.parent, n.slot,
         transform(c.folded, x -> unhex(sha2(concat(array_join(slice(n.children, 1, c.slot), ''), lower(hex(x)),
                                                    array_join(slice(n.children, c.slot + 2, size(n.children)), '')), 256))),
         concat(c.proof, unhex(array_join(slice(n.children, 1, c.slot), '')),
                unhex(array_join(slice(n.children, c.slot + 2, size(n.children)), '')))
  FROM climb c JOIN {nodes} n ON n.node = c.parent
)
SELECT tree, run, folded, proof FROM climb WHERE parent IS NULL
"""


def _recursive(spark: SparkSession, name: str, sql: str, **tables: DataFrame) -> DataFrame:
    """The stored result of a recursive query, whose rows Spark bounds by a setting unless that is lifted."""
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit, None)
    spark.conf.set(limit, "-1")
    try:
        return stored(spark.sql(sql, **tables), name)
    finally:
        spark.conf.set(limit, before) if before else spark.conf.unset(limit)


def check_rows(manifest: Manifest, claim: str = "leaf", key: str = "doc_id") -> DataFrame:
    """Whether the digest in column ``claim`` of the manifest's leaves still leads to the root.

    Returns the key, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (the digest
    of all siblings on the way, from the leaf up and left to right),
    ``folded_root`` (where the claim leads) and ``verified``.
    """
    member = F.struct("pos", F.col(key).alias("key"), "leaf", F.col(claim).alias("claim"))
    runs = manifest.leaves.groupBy("tree", F.expr(f"pos DIV {FAN}").alias("pos"), F.expr(f"(width + {FAN - 1}) DIV {FAN}").alias("width"), (F.col("width") == 1).alias("alone"))
    runs = stored(runs.agg(F.array_sort(F.collect_list(member)).alias("members")), "manifest-runs")

    def others(i: Column) -> tuple[Column, Column]:
        return F.array_join(F.slice("members.leaf", F.lit(1), i), ""), F.array_join(F.slice("members.leaf", i + 2, F.lit(FAN)), "")

    def first_fold(x: Column, i: Column) -> Column:
        left, right = others(i)
        return F.unhex(F.when(F.col("alone"), x["claim"]).otherwise(F.sha2(F.concat(left, x["claim"], right), 256)))

    start = _linked(runs, 1, manifest.groups.count()).select("tree", F.col("pos").alias("run"), "parent", "slot", F.transform("members", first_fold).alias("folded"))
    above = manifest.nodes.filter("tree = 0 OR level > 1")
    climbed = _recursive(start.sparkSession, "manifest-proofs", CLIMB_SQL, start=start, nodes=above)
    met = runs.withColumnRenamed("pos", "run").join(climbed, ["tree", "run"]).join(manifest.groups, "tree")
    each = met.select("members", "folded", "proof", "subroot", "root", F.posexplode("members").alias("i", "x"))
    folded = F.lower(F.hex(F.get("folded", F.col("i"))))
    return each.select(
        F.col("x.key").alias(key), "x.leaf", "subroot", "root",
        F.sha2(F.concat(*others(F.col("i")), F.lower(F.hex("proof"))), 256).alias("proof_sha256"),
        folded.alias("folded_root"), (folded == F.col("root")).alias("verified"),
    )


def manifest_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, checked against copies in which a third of them has lost its capitals.

    Where 3 divides the CRC-32 of the doc_id's decimal text, the claimed row has
    its A-Z in lower case, which only shows where the text has any.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    claimed = row_digest("doc_id", "source", "lang", "n_chars", F.when(changed, lowered).otherwise(F.col("text")))
    leaves = docs.select("doc_id", "lang", row_digest(*FIELDS).alias("leaf"), claimed.alias("claimed"))
    return check_rows(build_manifest(stored(leaves, "manifest-digests")), "claimed")
