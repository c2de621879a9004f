"""How far the sources of a language differ in their words.

Words are counted per source, and those in enough documents of the language are
kept and numbered. Each source is then a sorted list of (word number, count).
For every pair of sources one task merges their two lists: the shorter one
gallops through the longer, and words that both, one or neither of them use are
priced apart, so words that neither uses are never listed. A language with many
words is cut into blocks of word numbers, merged one by one and added up.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.tables import stored
from casebook.llm.texts import pieces

#: Letters A-Z and every character beyond ASCII, as UTF-8 bytes in lower case.
TERM = re.compile(rb"[a-z\x80-\xff]+")
GAP = re.compile(rb"[^A-Za-z\x80-\xff]")
#: Shares are whole numbers of this many parts.
PARTS = 1_000_000_000
COUNTS = "lang string, source string, term string, n long, n_docs long"


def term_counts(docs: DataFrame, held: int = 300_000) -> DataFrame:
    """Per lang and source, how often each term occurs and in how many documents, in parts to be added up.

    Each task adds up its own documents and hands on what it has whenever it
    holds ``held`` different terms.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, str], tuple[Counter[bytes], Counter[bytes]]] = {}

        def handed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, n_docs) in sums.items():
                terms = [*n]
                columns = [lang] * len(terms), [source] * len(terms), terms, [*n.values()], [n_docs[t] for t in terms]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()))],
                    ["lang", "source", "term", "n", "n_docs"],
                )
            sums.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch.column(i) for i in range(3))):
                n, n_docs = sums.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                seen: set[bytes] = set()
                for piece in pieces(text.as_py(), GAP):
                    terms = TERM.findall(piece.lower())
                    n.update(terms)
                    seen.update(terms)
                n_docs.update(seen)
            if sum(len(n) for n, _ in sums.values()) > held:
                yield from handed_on()
        yield from handed_on()

    texts = docs.select("lang", "source", F.col("text").cast("binary"))
    return texts.mapInArrow(counted, COUNTS.replace("term string", "term binary")).withColumn("term", F.col("term").cast("string"))


def share(n: str, whole: Column, smoothing: int) -> Column:
    """1 + floor(PARTS * (n + smoothing) / whole), in whole numbers throughout."""
    return F.lit(1) + F.call_function(
        "div", F.lit(PARTS).cast("decimal(10,0)") * (F.col(n) + smoothing).cast("decimal(19,0)"), whole.cast("decimal(19,0)")
    )


def shares(n: np.ndarray, whole: int, smoothing: int) -> np.ndarray:
    """``share`` for many counts, by long division in steps of a thousand (``whole`` below 9e15)."""
    rest, parts = n + smoothing, np.zeros_like(n)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        parts = parts * 1000 + digits
    return parts + 1


def merged(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], absent: tuple[int, int], width: int) -> int:
    """The summed differences of two sorted lists (term ids, shares) over ``width`` terms.

    ``absent`` holds the shares of a term that the first or the second list lacks.
    """
    if len(a[0]) > len(b[0]):
        a, b, absent = b, a, absent[::-1]
    # Searching for sorted keys goes on from where the last one was found.
    at = np.minimum(np.searchsorted(b[0], a[0]), max(len(b[0]) - 1, 0))
    both = b[0][at] == a[0] if len(b[0]) else np.zeros(len(a[0]), bool)
    only_b = np.ones(len(b[0]), bool)
    only_b[at[both]] = False
    neither = width - len(a[0]) - int(only_b.sum())
    return int(
        np.abs(a[1][both] - b[1][at[both]]).sum() + np.abs(a[1][~both] - absent[1]).sum()
        + np.abs(b[1][only_b] - absent[0]).sum() + neither * abs(absent[0] - absent[1])
    )


def audited(docs: DataFrame, min_docs: int = 30, smoothing: int = 5, top: int = 50, block_terms: int = 50_000) -> DataFrame:
    """How much each source of a language differs from the others, and the terms it favours.

    Terms are runs of letters A-Z, in lower case, and of characters beyond ASCII;
    those in ``min_docs`` documents of the language are kept. A source gives each
    kept term a share of PARTS, with ``smoothing`` added to every count. Rows with
    ``part`` = pair hold another source of the language and the summed differences
    of all shares; those with ``part`` = term hold one of the ``top`` terms whose
    share exceeds the language's most, and by how much. ``rank`` counts from 1 per
    source and part, ties in the order of the item. Null lang, source and text
    count as empty; a source without terms still stands in pairs. Repeated rows
    are documents of their own.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    word = Window.partitionBy("lang", "term")
    # One shuffle by term serves both the counts per source and the sums over the language.
    used = term_counts(docs).repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    used = used.withColumns(
        {"lang_n": F.sum("n").over(word), "lang_docs": F.sum("n_docs").over(word), "first": F.min("source").over(word) == F.col("source")}
    )
    used = stored(used.filter(F.col("lang_docs") >= min_docs).drop("n_docs", "lang_docs"), "terms")

    langs = used.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("n").alias("lang_all"))
    totals = docs.select("lang", "source").distinct().join(used.groupBy("lang", "source").agg(F.sum("n").alias("all")), ["lang", "source"], "left")
    smoothed = lambda n: F.coalesce(n, F.lit(0)) + smoothing * F.coalesce("terms", F.lit(0))
    groups = totals.join(langs, "lang", "left").select(
        "lang", "source", smoothed("all").alias("whole"), smoothed("lang_all").alias("lang_whole")
    )
    groups = stored(groups, "sources")
    pairs = groups.select("lang", F.col("source").alias("a")).join(groups.select("lang", F.col("source").alias("b")), "lang").filter("a < b")
    blocks = -(-(langs.agg(F.max("terms")).first()[0] or 1) // block_terms)
    summed = _differences(used, groups, pairs, smoothing, blocks).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    ways = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    priced = pairs.join(summed, ["lang", "a", "b"], "left").select("lang", F.coalesce("value", F.lit(0)).alias("value"), ways.alias("way"))

    own = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(own)
    p, q = share("n", F.col("whole"), smoothing), share("lang_n", F.col("lang_whole"), smoothing)
    favoured = used.join(groups, ["lang", "source"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (p - q).alias("value"))
    differing = priced.select("lang", "way.source", F.lit("pair").alias("part"), "way.item", "value").withColumn("rank", rank)
    return differing.unionByName(favoured.filter("value > 0").withColumn("rank", rank).filter(F.col("rank") <= top))


def _differences(used: DataFrame, groups: DataFrame, pairs: DataFrame, smoothing: int, blocks: int) -> DataFrame:
    """(lang, a, b, value) per pair and block of terms, from one task's merge of the two sources' lists."""
    block = F.pmod(F.xxhash64("term"), F.lit(blocks))
    placed = used.withColumn("block", block).withColumn("id", F.dense_rank().over(Window.partitionBy("lang", "block").orderBy("term")))
    widths = placed.groupBy("lang", "block").agg(F.max("id").alias("width"))
    lists = placed.groupBy("lang", "source", "block").agg(F.array_sort(F.collect_list(F.struct("id", "n"))).alias("counts"))
    sides = groups.join(widths, "lang").join(lists, ["lang", "source", "block"], "left").select(
        "lang", "source", "block", "width", "whole", F.col("counts.id").alias("ids"), F.col("counts.n").alias("counts")
    )
    sides = stored(sides, "term-lists")

    def compared(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        lists, absent = [], []
        for side in (left, right):
            ids, n = (np.zeros(0, np.int64) if x is None else np.asarray(x, np.int64) for x in (side.ids[0], side.counts[0]))
            lists.append((ids, shares(n, int(side.whole[0]), smoothing)))
            absent.append(int(shares(np.zeros(1, np.int64), int(side.whole[0]), smoothing)[0]))
        return pd.DataFrame([(*key[:3], merged(*lists, tuple(absent), int(left.width[0])))])

    keys = ["lang", "a", "b", "block"]
    left, right = (pairs.join(sides.withColumnRenamed("source", x), ["lang", x]) for x in "ab")
    # New names for one side, so that Spark tells the two apart.
    right = right.select(*[F.col(c).alias(c) for c in right.columns])
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compared, "lang string, a string, b string, value long")


def source_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sources of every language of the documents, compared with each other and with the language."""
    return audited(spark.read.parquet(f"{tables_dir}/documents.parquet"))


SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS i, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
                  regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words FROM documents),
t AS (SELECT i, lang, source, unnest(words) AS term FROM d),
kept AS (SELECT lang, term, count(*) AS n FROM t GROUP BY 1, 2 HAVING count(DISTINCT i) >= 30),
g AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT g.lang, g.source, k.term, k.n AS lang_n, coalesce(x.n, 0) AS n
      FROM g JOIN kept k USING (lang)
      LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM t GROUP BY 1, 2, 3) x USING (lang, source, term)),
p AS (SELECT *, 1 + 1000000000::HUGEINT * (n + 5) // (sum(n) OVER s + 5 * count(*) OVER s) AS p,
             1 + 1000000000::HUGEINT * (lang_n + 5) // (sum(lang_n) OVER s + 5 * count(*) OVER s) AS q
      FROM c WINDOW s AS (PARTITION BY lang, source)),
r AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
             coalesce((SELECT sum(abs(x.p - y.p)) FROM p x JOIN p y USING (lang, term)
                       WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
      FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
      UNION ALL SELECT lang, source, 'term', term, p - q FROM p WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
FROM r QUALIFY part = 'pair' OR rank <= 50
"""
