"""Language-model scores by context-tree weighting over bytes.

A byte is eight binary decisions, each predicted from the bytes before it. For
every context of up to ``depth`` bytes the Krichevsky-Trofimov estimate of the
training counts is mixed with that of the contexts one byte longer, weighted by
how well each explains the training text. The weights need only counts, so the
corpus is reduced to counts of byte n-grams first, and the tree is then built in
independent branches, one for each pair of last context bytes. Where a longer
context never occurred, the shorter one decides alone.

Documents are scored in blocks of bounded size. A block asks for the distinct
n-grams and words in it and gets back their values, so neither the model nor the
vocabulary has to fit into one task.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.language_id import held_out
from casebook.llm.tables import stored

DEPTH = 5
END = b"\n"
#: Bytes of text turned into n-grams at once, for counting and for scoring.
COUNTED, SCORED = 4_000_000, 500_000


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def gram_codes(streams: list[bytes], depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram (context and byte, the byte lowest) at each byte of all streams, and each stream's first place."""
    data = np.frombuffer(END * depth + (END * depth).join(streams), np.uint8).astype(np.int64)
    code = data[: len(data) - depth].copy()
    for i in range(1, depth + 1):
        code = (code << 8) | data[i : len(data) - depth + i]
    lengths = np.array([len(s) for s in streams])
    starts = np.cumsum(lengths) - lengths
    return code[np.repeat(starts + depth * np.arange(len(streams)) - starts, lengths) + np.arange(lengths.sum())], starts


def pieces(texts: Iterator[list[bytes]], most: int) -> Iterator[list[bytes]]:
    """Streams (words joined by spaces, and an end) in groups of about ``most`` bytes."""
    held, size = [], 0
    for words in texts:
        held.append(b" ".join(words) + END)
        size += len(held[-1])
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series at x + 8."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - sum(np.log(x + i) for i in range(8))


class Level:
    """One context length: for each n-gram and bit, the estimate of that bit, whether the context occurred, its weight."""

    def __init__(self, codes: np.ndarray, n: np.ndarray, depth: int, below: list | None) -> None:
        self.estimate, self.seen, self.weight = (np.empty((8, len(codes))) for _ in range(3))
        self.nodes = []
        own = codes & ((1 << 8 * (depth + 1)) - 1)
        for k in range(8):
            node, at = np.unique(own >> (8 - k), return_inverse=True)
            bit = (own >> (7 - k)) & 1
            ones, total = np.bincount(at, n * bit, len(node)), np.bincount(at, n, len(node))
            alone = log_gamma(ones + 0.5) + log_gamma(total - ones + 0.5) - np.log(np.pi) - log_gamma(total + 1)
            whole, weight = alone, np.ones(len(node))
            if below is not None:
                ids, values = below[k]
                parent = np.searchsorted(node, ids & ((1 << (8 * depth + k)) - 1))
                whole = np.logaddexp(alone, np.bincount(parent, values, len(node))) - np.log(2)
                weight = np.exp(alone - np.log(2) - whole)
            self.nodes.append((node, whole))
            self.estimate[k] = (np.where(bit == 1, ones[at], total[at] - ones[at]) + 0.5) / (total[at] + 1)
            self.seen[k], self.weight[k] = total[at] > 0, weight[at]

    def mix(self, longer: np.ndarray | None, longer_seen: np.ndarray | None) -> np.ndarray:
        """Each bit's probability, given that by the longer contexts and whether these occurred."""
        if longer is None:
            return self.estimate
        return np.where(longer_seen > 0, self.weight * self.estimate + (1 - self.weight) * longer, self.estimate)


def branch(codes: np.ndarray, n: np.ndarray, deep: int, shallow: int, below: list | None = None) -> list[Level]:
    """The levels from context length ``deep`` to ``shallow``."""
    levels = []
    for depth in range(deep, shallow - 1, -1):
        levels.append(Level(codes, n, depth, below))
        below = levels[-1].nodes
    return levels


def mixed_bits(levels: list[Level], p: np.ndarray | None = None, seen: np.ndarray | None = None) -> tuple:
    for level in levels:
        p, seen = level.mix(p, seen), level.seen
    return p, seen


class Lookup:
    """Values by distinct integer keys, for many keys at once.

    Each key has a slot by its hash, with two slots or more for a key. Keys that
    lost their slot to another are searched for in order.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.shift = np.uint64(63 - int(len(keys)).bit_length())
        self.keys = np.full(1 << (64 - int(self.shift)), -1, np.int64)
        self.values = np.zeros(len(self.keys), values.dtype)
        at = self.slots(keys)
        self.keys[at] = keys
        lost = self.keys[at] != keys
        self.values[at[~lost]] = values[~lost]
        order = np.argsort(keys[lost])
        self.lost, self.lost_values = keys[lost][order], values[lost][order]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        at = self.slots(keys)
        found, other = self.values[at], np.flatnonzero(self.keys[at] != keys)
        if len(other):
            found[other] = self.lost_values[np.searchsorted(self.lost, keys[other])]
        return found


TABLE = "part int, grams array<long>, n array<long>, words array<binary>, c array<long>"


def requests(blocks: DataFrame, depth: int = DEPTH, parts: int = 64) -> DataFrame:
    """(block, *TABLE): the distinct n-grams and words of each block with their training counts.

    ``blocks`` has block, text and train. The end of a text counts as the word
    "\\n". N-grams with the same two bytes before the last come into the same
    part, so a part holds whole branches of the tree.
    """

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        words: Counter[bytes] = Counter({END: 0})
        grams, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for train in (False, True):
            texts = rows["text"][rows["train"] == train]

            def counted() -> Iterator[list[bytes]]:
                for text in texts:
                    own = words_of(text)
                    words.update(own if train else dict.fromkeys(own, 0))
                    words[END] += train
                    yield own

            for streams in pieces(counted(), COUNTED):
                gram, n = np.unique(gram_codes(streams, depth)[0], return_counts=True)
                grams.append(gram)
                counts.append(n * train)
        gram, n = summed(grams, counts)
        word, c = np.array(list(words), dtype=object), np.fromiter(words.values(), np.int64)
        by_gram = ((gram >> 8) & 0xFFFF) * 40503 % 65521 % parts
        by_word = np.fromiter(map(zlib.crc32, words), np.int64) % parts
        block = int(rows["block"].iloc[0])
        out = [(block, i, gram[g], n[g], word[w], c[w]) for i in range(parts) for g, w in [(by_gram == i, by_word == i)]]
        return pd.DataFrame(out, columns=["block", "part", "grams", "n", "words", "c"])

    return blocks.groupBy("block").applyInPandas(ask, f"block int, {TABLE}")


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their counts added up."""
    key, at = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(at, np.concatenate(counts), len(key)).astype(np.int64)


def merged(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows of TABLE for one part as one row."""
    gram, n = summed(list(rows["grams"]), list(rows["n"]))
    words: dict[bytes, int] = {}
    for own, c in zip(rows["words"], rows["c"]):
        for w, k in zip(own, c):
            words[w] = words.get(w, 0) + k
    return pd.DataFrame({"part": rows["part"].iloc[:1], "grams": [gram], "n": [n], "words": [list(words)], "c": [list(words.values())]})


def with_values(table: DataFrame, depth: int = DEPTH) -> tuple[DataFrame, int, int]:
    """``table`` (one row of TABLE for each part) with ``value``, and the number of training tokens and of distinct ones.

    The value of an n-gram is the log10 probability of its last byte after the
    others. The two shortest context lengths, at most 65,536 n-grams, are mixed on
    the driver.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            codes, c = row.grams, np.asarray(row.c)
            out = [pd.DataFrame({"bit": -2, "node": [0, 1], "value": [float(c.sum()), float((c > 0).sum())]})]
            out.append(pd.DataFrame({"bit": -1, "node": codes & 0xFFFF, "value": row.n.astype(float)}))
            if len(codes):
                for k, (node, whole) in enumerate(branch(codes, row.n, depth, 2)[-1].nodes):
                    out.append(pd.DataFrame({"bit": k, "node": node & ((1 << (8 + k)) - 1), "value": whole}))
            yield pd.concat(out).groupby(["bit", "node"], as_index=False).sum()

    top = table.mapInPandas(sums, "bit long, node long, value double").groupBy("bit", "node").agg(F.sum("value").alias("value"))
    top = top.toPandas().sort_values(["bit", "node"])
    pick = lambda bit: tuple(top.loc[top["bit"] == bit, c].to_numpy() for c in ("node", "value"))
    known, n = pick(-1)
    short = [(x.estimate, x.seen, x.weight) for x in branch(known, n, 1, 0, [pick(k) for k in range(8)])] if len(known) else []

    def values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for codes, n in zip(batch["grams"], batch["n"]):
                p = np.ones((8, 0))
                if len(codes):
                    p, seen = mixed_bits(branch(codes, n, depth, 2))
                    at = np.searchsorted(known, codes & 0xFFFF)
                    for estimate, own_seen, weight in short:
                        p = np.where(seen > 0, weight[:, at] * estimate[:, at] + (1 - weight[:, at]) * p, estimate[:, at])
                        seen = own_seen[:, at]
                out.append(np.log10(p).sum(axis=0).astype(np.float32))
            yield batch[["part", "grams", "words", "c"]].assign(value=out)

    valued = table.mapInPandas(values, "part int, grams array<long>, words array<binary>, c array<long>, value array<float>")
    tokens = pick(-2)[1]
    return valued, int(tokens[0]) if len(tokens) else 0, int(tokens[1]) if len(tokens) else 0


def answers(asked: DataFrame, valued: DataFrame, n_groups: int) -> DataFrame:
    """(block, grams, value, words, c): what each block asked for. ``asked`` has ``blocks``, the group of the block."""

    def look_up(wanted: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        found, row = [], table.iloc[0]
        count = dict(zip(row["words"], row["c"]))
        for block, grams, words in zip(wanted["block"], wanted["grams"], wanted["words"]):
            found.append((block, grams, row["value"][np.searchsorted(row["grams"], grams)], words, [count[w] for w in words]))
        return pd.DataFrame(found, columns=["block", "grams", "value", "words", "c"])

    everywhere = valued.withColumn("blocks", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))))
    left = asked.select("part", "blocks", "block", "grams", "words").groupBy("part", "blocks")
    return left.cogroup(everywhere.groupBy("part", "blocks")).applyInPandas(
        look_up, "block int, grams array<long>, value array<float>, words array<binary>, c array<long>"
    )


def scored(docs: DataFrame, depth: int = DEPTH, block_bytes: int = 24_000_000, group_blocks: int = 32) -> DataFrame:
    """Model and word-frequency scores of rows (doc_id, text, held_out); rows not held out are the training text.

    A null text counts as empty: it has one token, the end. ``score`` is the
    log10 probability of the words, the single spaces between them and the end;
    ``base_score`` that of the tokens by their smoothed frequency. Blocks are
    merged in groups first, so no task meets all of them. Distinct n-grams grow
    about as the square root of the text, and so do the number of parts and the
    blocks of a group: a part keeps its size, and the parts handed to all groups
    grow no faster than the text.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, -(-size // block_bytes))
    growth = max(4, math.isqrt(n_blocks))
    parts, group_blocks = 16 * growth, group_blocks * growth // 4
    block = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int").alias("block")
    blocks = docs.select("doc_id", "text", "held_out", (~F.col("held_out")).alias("train"), block)
    asked = stored(requests(blocks.select("block", "text", "train"), depth, parts), "requests")
    asked = asked.withColumn("blocks", F.floor(F.col("block") / group_blocks).cast("int"))
    table = asked.groupBy("part", "blocks").applyInPandas(merged, TABLE).groupBy("part").applyInPandas(merged, TABLE)
    valued, n, v = with_values(stored(table, "counts"), depth)
    found = answers(asked, valued, -(-n_blocks // group_blocks))

    def score(rows: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        count = {w: c for words, counts in zip(table["words"], table["c"]) for w, c in zip(words, counts)}
        value = Lookup(np.concatenate(list(table["grams"])), np.concatenate(list(table["value"])))
        facts, sums = [], []

        def counted() -> Iterator[list[bytes]]:
            for text in rows["text"]:
                own = words_of(text)
                c = np.fromiter(map(count.__getitem__, own), float, len(own))
                c = np.append(c, count[END])
                facts.append((len(c), int((c > 0).sum()), float(np.log10((c + 1) / (n + v + 1)).sum())))
                yield own

        for streams in pieces(counted(), SCORED):
            codes, starts = gram_codes(streams, depth)
            sums.append(np.add.reduceat(value.find(codes), starts, dtype=float))
        facts = np.array(facts)
        return pd.DataFrame({
            "doc_id": rows["doc_id"], "held_out": rows["held_out"], "n_tokens": facts[:, 0].astype(int),
            "n_known": facts[:, 1].astype(int), "train_tokens": n, "base_score": facts[:, 2], "score": np.concatenate(sums),
        })

    left = blocks.select("doc_id", "text", "held_out", "block").groupBy("block")
    return left.cogroup(found.groupBy("block")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def model_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents under a model of six sevenths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return scored(docs.select("doc_id", "text", held_out(folds=7).alias("held_out")))
