"""Quality rules with an isolation forest over the same statistics.

Fixed limits on single statistics miss documents that are odd in a way nobody
wrote a rule for. An isolation forest cuts random statistics at random values:
odd documents end up alone after few cuts, ordinary ones after many. The score
above which a document goes is read off documents labelled good or bad.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.tables import stored
from casebook.llm.texts import pieces

SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Bytes that are no character of a word: white space, and all but the first byte of a character.
NOT_COUNTED = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


def repeated_words(text: bytes, window: int = 3) -> tuple[int, int]:
    """The words of ``text``, and how many of them lie in a run of ``window`` words that occurs again."""
    ids: dict[bytes, int] = {}
    parts = [np.fromiter((ids.setdefault(w, len(ids)) for w in piece.split()), np.int64) for piece in pieces(text, SPACE)]
    words = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    n = len(words) - window + 1
    if n < 2:
        return len(words), 0
    runs = words[:n]
    for i in range(1, window):
        runs = np.unique(runs * len(ids) + words[i : n + i], return_inverse=True)[1]
    again = np.bincount(runs)[runs] > 1
    covered = np.zeros(len(words), bool)
    for i in range(window):
        covered[i : n + i] |= again
    return len(words), int(covered.sum())


def text_statistics(text: bytes | None) -> tuple[int, ...]:
    """The values of STATISTICS for a text in UTF-8; all 0 for none."""
    text = text or b""
    n_words, n_repeat = repeated_words(text)
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    without = lambda chars: len(text) - len(text.translate(None, chars))
    return n_words, len(text) - without(NOT_COUNTED), without(SYMBOLS), len(lines) - len(set(lines)), n_repeat, len(lines), without(CAPITALS)


def features(s: pd.DataFrame) -> np.ndarray:
    """The statistics as rates, which do not depend on the length of the text."""
    words, chars, lines = (np.maximum(s[c].to_numpy(float), 1) for c in ("n_words", "word_chars", "n_lines"))
    rates = s.word_chars / words, s.n_symbols / words, s.n_dup_lines / lines, s.n_repeat_words / words, s.n_capitals / chars
    return np.stack([np.asarray(x, float) for x in rates], axis=1)


class Forest(NamedTuple):
    """Trees as arrays (tree, node); the children of node i are 2i+1 and 2i+2, and ``depth`` counts a leaf's path."""

    feature: np.ndarray
    cut: np.ndarray
    depth: np.ndarray
    rows: int


def mean_path(n: np.ndarray | int) -> np.ndarray:
    """The mean number of cuts that part one of ``n`` rows from the others in a random tree."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1), np.where(n == 2, 1.0, 0.0))


def plant(sample: np.ndarray, trees: int = 100, rows: int = 256, seed: int = 0) -> Forest:
    """A forest whose trees each cut ``rows`` random rows of ``sample`` at random values of random features."""
    rng = np.random.default_rng(seed)
    rows = min(rows, len(sample))
    height = int(np.ceil(np.log2(max(rows, 2))))
    nodes = 2 ** (height + 1) - 1
    feature, cut, depth = np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf), np.zeros((trees, nodes))
    for t in range(trees):
        todo = [(0, 0, sample[rng.choice(len(sample), rows, replace=False)])]
        while todo:
            node, level, part = todo.pop()
            low, high = (part.min(axis=0), part.max(axis=0)) if len(part) else (np.zeros(1), np.zeros(1))
            if level == height or not (low < high).any():
                depth[t, node] = level + mean_path(len(part))
                # A leaf above the last level hands its rows down on the left.
                while 2 * node + 1 < nodes:
                    node = 2 * node + 1
                    depth[t, node] = level + mean_path(len(part))
                continue
            f = rng.choice(np.flatnonzero(low < high))
            feature[t, node], cut[t, node] = f, rng.uniform(low[f], high[f])
            left = part[:, f] <= cut[t, node]
            todo += [(2 * node + 1, level + 1, part[left]), (2 * node + 2, level + 1, part[~left])]
    return Forest(feature, cut, depth, rows)


def anomaly(forest: Forest, x: np.ndarray) -> np.ndarray:
    """How odd each row of ``x`` is: near 1 after very few cuts, 0.5 and less for ordinary rows."""
    paths = np.zeros(len(x))
    every, height = np.arange(len(x)), int(np.log2(forest.depth.shape[1] + 1)) - 1
    for feature, cut, depth in zip(forest.feature, forest.cut, forest.depth):
        node = np.zeros(len(x), np.int64)
        for _ in range(height):
            node = 2 * node + 1 + (x[every, feature[node]] > cut[node])
        paths += depth[node]
    return 2.0 ** (-paths / len(forest.depth) / max(float(mean_path(forest.rows)), 1.0))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the column ``statistics``, a struct of the STATISTICS of each whole text (all 0 for null)."""

    @F.pandas_udf(", ".join(f"{c} long" for c in STATISTICS))
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=STATISTICS, dtype="int64")

    return docs.withColumn("statistics", measured(F.col(text).cast("binary")))


def base_failed() -> Column:
    """The fixed rules: under 50 words, or over half of them in repeated runs."""
    return (F.col("statistics.n_words") < 50) | (100 * F.col("statistics.n_repeat_words") > 50 * F.col("statistics.n_words"))


def grow(measured: DataFrame, key: str = "doc_id", rows: int = 25_600, seed: int = 0) -> Forest | None:
    """A forest over about ``rows`` rows of ``measured``, drawn by a hash of ``key``; None without rows.

    Rows are drawn before they reach Spark's driver, so what it receives does not
    grow with the table. Twice that number is a bound should one key fill the draw.
    """
    n = measured.count()
    draw = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 30)) < int((1 << 30) * min(1.0, 1.1 * rows / max(n, 1)))
    x = features(measured.filter(draw | F.lit(n <= rows)).select("statistics.*").limit(2 * rows).toPandas())
    return plant(x[np.lexsort(x.T)], seed=seed) if len(x) else None


def with_anomaly(measured: DataFrame, forest: Forest | None) -> DataFrame:
    """``measured`` with the column ``anomaly`` (0 to 1; 0 without a forest)."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(anomaly(forest, features(batch)))

    return measured.withColumn("anomaly", scored("statistics") if forest else F.lit(0.0))


def calibrated(scored: DataFrame, labels: DataFrame, key: str = "doc_id", cost: float = 2.0) -> float:
    """The anomaly from which documents go, read off the labelled rows (``quality`` 1 or 0) that pass the fixed rules.

    It gets the largest share of bad documents less ``cost`` times the share of
    good ones. Scores are counted in steps of 0.001 over all labelled rows. If
    good or bad ones are missing, nothing goes.
    """
    known = scored.filter(~base_failed()).join(labels.select(key, "quality"), key)
    counts: dict[int, Counter[int]] = {0: Counter(), 1: Counter()}
    for r in known.groupBy(F.floor(F.col("anomaly") * 1000).alias("step"), "quality").count().filter("quality in (0, 1)").collect():
        counts[r["quality"]][r["step"]] += r["count"]
    if not counts[0] or not counts[1]:
        return np.inf
    bad, good = (np.array([counts[q][i] for i in range(1002)])[::-1].cumsum()[::-1] / counts[q].total() for q in (0, 1))
    return int(np.argmax(bad - cost * good)) / 1000


def judged(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document: ``key``, the statistics, ``base_failed``, ``anomaly`` and ``kept``.

    A document is kept if it passes the fixed rules and its anomaly lies below
    the calibrated limit. A null or empty text counts as no words and goes.
    Repeated rows are judged alike; other columns are left out.
    """
    measured = stored(with_statistics(docs.select(key, "text")).select(key, "statistics"), "rule-statistics")
    scored = stored(with_anomaly(measured, grow(measured, key)), "rule-anomalies")
    limit = F.lit(calibrated(scored, labels, key))
    return scored.select(key, "statistics.*", base_failed().alias("base_failed"), "anomaly", (~base_failed() & (F.col("anomaly") < limit)).alias("kept"))


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's rule statistics and whether it is kept."""
    found = judged(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels")))
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select("doc_id", *base, "anomaly")
