"""Applicants: linking those entered more than once, and counting them over trailing months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import dense_months
from ..functions.columns import month_of
from ..functions.groups import linked_groups
from ..runtime import fresh_dir
from ..sources.extracts import Extracts
from ..sources.store import read_monthly, write_monthly
from .cases import CASES_SQL, load_cases

#: Polish letters and how they are read without their marks.
MARKED, PLAIN = "ąćęłńóśźż", "acelnoszz"


def plain_name(name: str) -> Column:
    """A name in lower case, without marks on Polish letters and without white space."""
    return F.translate(F.regexp_replace(F.lower(name), r"[\s\p{Z}]+", ""), MARKED, PLAIN)


def _alike(names: DataFrame) -> DataFrame:
    """Links (a, b) that join all names of one kind that differ by one character.

    ``names`` has one ``node`` per kind and name. Every name is dealt to all texts
    that it becomes when one character is taken out. Names that lose a character
    at the same place of the same text differ by that character alone, and a name
    equal to the text lacks one that they have; each of them is linked to one
    other, so frequent texts give no more links than they have names.
    """
    shorter = F.transform(
        F.sequence(F.lit(1), F.length("name")),
        lambda i: F.struct(i.alias("place"), F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))).alias("rest")),
    )
    whole = F.array(F.struct(F.lit(0).alias("place"), F.col("name").alias("rest")))
    dealt = names.select("party_type", "birth_date", "node", F.explode(F.concat(whole, shorter)).alias("_t")).select("party_type", "birth_date", "node", "_t.*")
    text = Window.partitionBy("party_type", "birth_date", "rest")
    place = Window.partitionBy("party_type", "birth_date", "rest", "place")
    met = dealt.select("node", F.min(F.when(F.col("place") == 0, F.col("node"))).over(text).alias("_whole"), F.min("node").over(place).alias("_first"))
    return met.select(F.col("node").alias("a"), F.explode(F.array("_whole", "_first")).alias("b")).where("b IS NOT NULL AND a <> b").distinct()


def applicant_matches(applicants: DataFrame, partner_applicants: DataFrame) -> DataFrame:
    """Every record of an applicant entered more than once, and the record to keep.

    Records of either register match when party type and birth date agree (or
    both lack the date) and their names, as ``plain_name`` reads them, are equal or
    differ by one character. Matches chain. The first record is kept, our own
    register before the partner's. Records without a name match nothing.
    """
    kind = ["party_type", "birth_date"]
    records = applicants.select(F.lit("applicants").alias("register"), "party_id", *kind, "display_name").unionByName(
        partner_applicants.select(F.lit("partner_applicants").alias("register"), "party_id", *kind, "display_name")
    )
    named = records.withColumn("name", plain_name("display_name")).where("name <> '' AND party_type IS NOT NULL").select(F.struct("register", "party_id").alias("record"), *kind, "name")
    # Equal names become one node, the first of their records.
    same = Window.partitionBy(*kind, "name")
    noded = named.withColumn("node", F.min("record").over(same))
    names = noded.where("record = node").drop("record").distinct()
    groups = linked_groups(_alike(names))
    grouped = noded.select("record", "node").distinct().join(groups, "node", "left").select("record", F.coalesce("first", "node").alias("kept"))
    sizes = grouped.groupBy("kept").agg(F.count(F.lit(1)).alias("n_records")).where("n_records > 1")
    return grouped.join(sizes, "kept").select(
        "record.register", "record.party_id", F.col("kept.register").alias("kept_register"), F.col("kept.party_id").alias("kept_party_id"), "n_records"
    )


def store_party_summaries(cases: DataFrame, path: str, log2_cells: int = 14) -> None:
    """Store one mergeable summary of the applicants of each opening month, replacing only the months of ``cases``.

    A summary takes 2**log2_cells bytes or less; counts from it are about
    1 / 2**(log2_cells / 2) off.
    """
    opened = cases.where("opened_on IS NOT NULL AND party_id IS NOT NULL")
    write_monthly(opened.groupBy(month_of("opened_on").alias("month")).agg(F.hll_sketch_agg("party_id", F.lit(log2_cells)).alias("parties")), path)


def rolling_distinct_parties(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Distinct applicants over each month and those before it, from the stored summaries alone.

    Covers every month from the first to the last summary; a window in which no
    case opened counts 0.
    """
    calendar = dense_months(summaries)
    reached = F.explode(F.sequence("month", F.add_months("month", months - 1), F.expr("INTERVAL 1 MONTH"))).alias("month")
    merged = summaries.select(reached, "parties").groupBy("month").agg(F.hll_sketch_estimate(F.hll_union_agg("parties")).alias("n"))
    return calendar.join(merged, "month", "left").select("month", F.coalesce("n", F.lit(0)).cast("double").alias("n_parties_12m"))


def applicant_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link the applicants of both registers, store the list and return the stored rows."""
    x, path = Extracts(spark, tables_dir), fresh_dir(spark, "applicant_matches")
    applicant_matches(x.applicants, x.partner_applicants).write.parquet(path)
    return spark.read.parquet(path)


def rolling_distinct_parties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = fresh_dir(spark, "party_summaries")
    store_party_summaries(load_cases(spark, tables_dir), path)
    return rolling_distinct_parties(read_monthly(spark, path))


# DuckDB statement that compares all pairs of names and follows every chain.
APPLICANT_MATCHES_SQL = """
WITH RECURSIVE r AS (
  SELECT *, translate(regexp_replace(lower(display_name), '\\s+', '', 'g'), 'ąćęłńóśźż', 'acelnoszz') AS name
  FROM (SELECT 'applicants' AS register, party_id, party_type, birth_date, display_name FROM applicants
        UNION ALL SELECT 'partner_applicants', party_id, party_type, birth_date, display_name FROM partner_applicants)),
m AS (SELECT a.register AS r1, a.party_id AS p1, b.register AS r2, b.party_id AS p2 FROM r a JOIN r b
        ON a.party_type = b.party_type AND a.birth_date IS NOT DISTINCT FROM b.birth_date
       AND a.name <> '' AND b.name <> '' AND levenshtein(a.name, b.name) <= 1),
c AS (SELECT r1, p1, r2, p2 FROM m UNION SELECT c.r1, c.p1, m.r2, m.p2 FROM c JOIN m ON c.r2 = m.r1 AND c.p2 = m.p1)
SELECT r1 AS register, p1 AS party_id, min((r2, p2))[1] AS kept_register, min((r2, p2))[2] AS kept_party_id, count(*) AS n_records
FROM c GROUP BY 1, 2 HAVING count(*) > 1
"""

# The exact counts, which the summaries estimate.
ROLLING_DISTINCT_PARTIES_SQL = f"""
WITH cases AS ({CASES_SQL}),
k AS (SELECT CAST(date_trunc('month', opened_on) AS DATE) AS month, party_id FROM cases WHERE opened_on IS NOT NULL AND party_id IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series((SELECT min(month) FROM k), (SELECT max(month) FROM k), INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT cal.month, CAST(count(DISTINCT party_id) AS DOUBLE) AS n_parties_12m
FROM cal LEFT JOIN k ON k.month <= cal.month AND k.month > cal.month - INTERVAL 12 MONTH GROUP BY 1
"""
