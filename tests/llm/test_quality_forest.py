import re

import numpy as np
from pyspark.sql import functions as F

from casebook.llm import quality_forest
from casebook.llm.texts import pieces


def counted(text):
    """The statistics one by one, in plain Python."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), sum(x in lines[:i] for i, x in enumerate(lines)),
        len(covered), len(lines), len(re.findall("[A-Z]", text or "")),
    )


def test_pieces_keep_words_whole():
    text = ("word " * 50 + "x" * 99 + " end").encode()
    cut = list(pieces(text, quality_forest.SPACE, 7))
    assert len(cut) > 20 and b"".join(cut) == text
    assert [w for p in cut for w in p.split()] == text.split()
    assert list(pieces(b"", quality_forest.SPACE)) == []


def test_path_lengths_equal_walking_the_trees():
    x = np.random.default_rng(0).normal(size=(300, 3)).round(1)
    x[:, 2] = 1
    forest = quality_forest.plant(x, trees=7, rows=64)

    def walk(row, tree):
        node = 0
        while 2 * node + 1 < forest.depth.shape[1]:
            node = 2 * node + (2 if row[forest.feature[tree, node]] > forest.cut[tree, node] else 1)
        return forest.depth[tree, node]

    want = [2 ** (-np.mean([walk(r, t) for t in range(7)]) / quality_forest.mean_path(64)) for r in x]
    assert np.allclose(quality_forest.anomaly(forest, x), want)
    same = quality_forest.plant(np.ones((5, 2)), trees=3)
    assert np.allclose(same.depth[:, 0], quality_forest.mean_path(5))


def test_odd_texts_go_and_held_out_labels_agree(spark, small_dir):
    tables = [spark.read.parquet(f"{small_dir}/../sf0.01/{t}.parquet") for t in ("documents", "labels")]
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    found = quality_forest.judged(tables[0], tables[1].filter(~held_out)).join(tables[1].filter(held_out), "doc_id").toPandas()
    judged = found[~found.base_failed]
    assert judged[judged.quality == 1].kept.mean() > 0.95 and judged[judged.quality == 0].kept.mean() < 0.2
