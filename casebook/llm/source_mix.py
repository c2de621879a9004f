"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. Whole epochs of the source come first; the
rest of the budget goes to documents in the order of Efraimidis-Spirakis keys,
exponential draws divided by the document's quality weight, up to the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.tables import stored

#: Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)


def n_words(text: str) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality(text: str, size: str) -> Column:
    """A document's quality weight: 1, or 0.5 where the mean word length is not that of prose."""
    mean = F.try_divide(F.coalesce(F.char_length(text), F.lit(0)), F.col(size))
    return F.when(mean.between(3, 12), 1.0).otherwise(0.5)


def source_targets(sizes: DataFrame, total: float = 1.5, most: float = 2.0) -> DataFrame:
    """(source, source_size, source_rows, target) from rows of (source, size).

    Sources share ``total`` times all words by weight. A target stops at ``most``
    times its source, and the excess is shared by weight among the others until
    none is above: with the sources sorted by limit per weight, those before the
    level where the rest fits are at their limit. Works on one row per source.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in SOURCE_WEIGHTS])
    per = per.withColumn("w", F.element_at(weights, (place % len(SOURCE_WEIGHTS) + 1).cast("int")))
    per = per.withColumn("limit", F.col("source_size") * most)
    order = Window.orderBy(F.col("limit") / F.col("w"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing))
    whole = F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) * total
    per = per.withColumn("level", (whole - before) / left)
    free = F.when(F.col("limit") / F.col("w") > F.col("level"), F.col("level"))
    level = F.max(free).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least("limit", F.coalesce(F.col("w") * level, F.col("limit")))
    return per.select("source", "source_size", "source_rows", target.alias("target"))


def mixed(docs: DataFrame, seed: int = 0, bucket_rows: int = 20_000) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, how often the mix takes the document.

    ``docs`` has doc_id, source, size and weight (over 0). The keys are hashes of
    doc_id and seed, so reruns agree. A source is cut into key ranges of about
    ``bucket_rows`` documents, whose word counts are summed first, so that only
    ranges are sorted and a hot source spreads over many tasks. The document that
    crosses the budget is taken if more than half of it fits. Null sources are a
    source of their own. Columns of ``docs`` named like the new ones are replaced.
    """
    docs = docs.drop("source_size", "source_rows", "target", "copies")
    targets = source_targets(docs).withColumnRenamed("source", "_source")
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key = -F.log(draw) / F.col("weight")
    ranges = F.ceil(F.col("source_rows") / bucket_rows)
    keyed = docs.join(targets, docs["source"].eqNullSafe(targets["_source"])).withColumn("_key", key)
    keyed = keyed.withColumn("_range", F.floor((1 - F.exp(-F.col("_key"))) * ranges))
    sums = keyed.groupBy("_source", "_range").agg(F.sum("size").alias("_words"))
    up_to = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        F.col("_source").alias("_of"), F.col("_range").alias("_at"), F.coalesce(F.sum("_words").over(up_to), F.lit(0)).alias("_start")
    )
    placed = keyed.join(sums, keyed["_source"].eqNullSafe(sums["_of"]) & (keyed["_range"] == sums["_at"]))
    inside = Window.partitionBy("_source", "_range").orderBy("_key", "doc_id", "size")
    before = F.col("_start") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rest = F.col("target") - epochs * F.col("source_size")
    extra = (F.col("size") > 0) & (before + F.col("size") / 2 < rest)
    return placed.withColumn("copies", (epochs + extra.cast("int")).cast("int")).select(
        *docs.columns, "source_size", "target", "copies"
    )


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the columns of ``docs``."""
    sized = docs.withColumn("size", n_words("text")).withColumn("weight", quality("text", "size"))
    taken = mixed(sized, seed).filter("copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("size", n_words("text"))
    sizes = stored(docs.select("doc_id", "source", "size", quality("text", "size").alias("weight")), "sizes")
    return mixed(sizes).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken")
    )
