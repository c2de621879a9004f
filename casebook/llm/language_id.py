"""Language identification that labels every word of code-switched text.

A linear-chain conditional random field gives each word a language. A word's
evidence is the sum of learned weights of its byte n-grams, of which those at
its edges are its affixes, and of its entry in a lexicon of frequent words.
Learned transitions tie neighbouring words together, and forward-backward gives
each word's probabilities. A document's language is the one with the highest
mean probability over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.tables import tidy

#: Letters with the marks that combine with them. Number signs such as a circled 1 are no letters.
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
UNKNOWN = "und"
ORDERS = (1, 2, 3, 4)
TABLE_BITS = 16
#: New words whose evidence is summed at once, which bounds the memory for their n-grams.
FRESH = 20_000
#: Words labelled at once, and words whose evidence a task keeps from one batch to the next.
MOST_WORDS = 200_000


@dataclass
class Chain:
    """A trained field: weights of hashed n-grams and lexicon words, transition scores, language names."""

    languages: list[str]
    grams: np.ndarray
    lexicon: dict[str, int]
    words: np.ndarray
    moves: np.ndarray


def gram_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte n-grams of all ``words`` in one array, and where each word's begin.

    Words are framed by spaces, so n-grams that touch a space are affixes. The
    n-gram of each order is taken at every byte of the framed word; one that
    runs over its end is cut there and so repeats a shorter affix.
    """
    text = np.frombuffer((" " + "  ".join(words) + " ").encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    ends = np.flatnonzero((text[:-1] == 32) & (text[1:] == 32)) + 1
    starts = np.concatenate([[0], ends])
    after = np.concatenate([ends, [len(text)]])
    left = np.repeat(after, after - starts) - np.arange(len(text))
    code = np.zeros(len(text), np.uint32)
    out = np.empty((len(text), len(ORDERS)), np.uint32)
    for i, n in enumerate(ORDERS):
        inside = left >= n
        byte = np.zeros(len(text), np.uint32)
        byte[: len(text) - n + 1] = text[n - 1 :] + 1
        code = np.where(inside, code * np.uint32(0x01000193) + byte, code)
        out[:, i] = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS)
    return out.ravel().astype(np.int64), starts * len(ORDERS)


def word_scores(model: Chain, words: list[str]) -> np.ndarray:
    """The evidence of each word for each language."""
    if not words:
        return np.zeros((0, len(model.languages)), np.float32)
    at, starts = gram_features(words)
    scores = np.add.reduceat(model.grams[at], starts, axis=0)
    scores /= np.diff(np.append(starts, len(at)))[:, None]
    known = np.array([model.lexicon.get(w, 0) for w in words])
    return scores + model.words[known]


def _time_major(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sequences sorted longest first: rows still running at each step, and each item's place step by step."""
    running = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1][1:]
    steps = np.concatenate([[0], np.cumsum(running)])
    starts = np.cumsum(lengths) - lengths
    t = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    return running, steps[t] + np.repeat(np.arange(len(lengths)), lengths)


def marginals(evidence: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over all sequences at once, one step of all of them at a time.

    ``evidence`` holds the words' scores sequence after sequence, longest
    sequence first. Returns each word's language probabilities, the expected
    transitions summed over all words, and each sequence's mean probabilities.
    """
    running, place = _time_major(lengths)
    top = evidence.max(axis=1, keepdims=True)
    odds = np.empty_like(evidence)
    odds[place] = np.exp(evidence - top)
    step = np.exp(moves).astype(evidence.dtype)
    forward, scale, at = np.empty_like(odds), [], 0
    for t, n in enumerate(running):
        now = odds[at : at + n] if t == 0 else (before[:n] @ step) * odds[at : at + n]
        total = now.sum(axis=1, keepdims=True)
        before = now / total
        forward[at : at + n] = before
        scale.append(total)
        at += n
    pairs, k = np.zeros_like(step), evidence.shape[1]
    back = np.ones((0, k), evidence.dtype)
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at -= n
        if len(back) < n:  # sequences that end here
            back = np.concatenate([back, np.ones((n - len(back), k), evidence.dtype)])
        ahead = back * odds[at : at + n] / scale[t]
        forward[at : at + n] *= back
        if t:
            pairs += (forward[at - running[t - 1] : at - running[t - 1] + n].T @ ahead) * step
            back = ahead @ step.T
    gamma = forward[place]
    gamma /= gamma.sum(axis=1, keepdims=True)
    some = lengths > 0
    means = np.zeros((len(lengths), k), evidence.dtype)
    if some.any():
        sums = np.add.reduceat(gamma, (np.cumsum(lengths) - lengths)[some], axis=0)
        means[some] = sums / lengths[some, None]
    return gamma, pairs, means


def train(
    passages: pd.DataFrame, languages: list[str], seed: int = 0, sequences: int = 1500, lexicon_words: int = 5000, rounds: int = 40
) -> Chain:
    """Fit a field on rows of (text, lang).

    Training sequences splice runs of words from passages of random languages,
    so that the transitions are learned on text that switches. The lexicon holds
    the most frequent words of the passages. Weights follow the gradient of the
    log-likelihood with a step size adapted to each weight.
    """
    rng, k = np.random.default_rng(seed), len(languages)
    pools = [[w for w in (WORD.findall(t.lower()) for t in passages["text"][passages["lang"] == lang]) if w] for lang in languages]
    runs, labels, lengths = [], [], []
    for _ in range(sequences):
        n = 0
        for _ in range(rng.integers(1, 4)):
            y = int(rng.integers(k))
            if pools[y]:
                words = pools[y][rng.integers(len(pools[y]))]
                first = int(rng.integers(max(1, len(words) - 5)))
                run = words[first : first + int(rng.integers(3, 20))]
                runs += run
                labels += [y] * len(run)
                n += len(run)
        lengths.append(n)
    order = np.argsort(-np.array(lengths), kind="stable")
    starts = np.cumsum(lengths) - lengths
    take = np.concatenate([np.arange(starts[i], starts[i] + lengths[i]) for i in order])
    labels, lengths = np.array(labels)[take], np.array(lengths)[order]
    kinds, word = np.unique(np.array(runs, dtype=object)[take].astype(str), return_inverse=True)
    counts = np.bincount(word)
    frequent = np.argsort(-counts, kind="stable")[:lexicon_words]
    lexicon = {str(kinds[i]): j + 1 for j, i in enumerate(frequent) if counts[i] > 2}
    model = Chain(
        languages, np.zeros((1 << TABLE_BITS, k), np.float32), lexicon, np.zeros((lexicon_words + 1, k), np.float32),
        np.zeros((k, k), np.float32),
    )
    at, starts = gram_features(list(map(str, kinds)))
    sizes = np.diff(np.append(starts, len(at)))
    owner, known = np.repeat(np.arange(len(kinds)), sizes), np.array([lexicon.get(str(w), 0) for w in kinds])
    truth = np.zeros((len(word), k), np.float32)
    truth[np.arange(len(word)), labels] = 1
    first = np.cumsum(lengths) - lengths
    inner = np.ones(len(word), bool)
    inner[first[first < len(word)]] = False
    seen = np.zeros((k, k), np.float32)
    np.add.at(seen, (labels[np.flatnonzero(inner) - 1], labels[inner]), 1)
    squares = [np.full_like(w, 1e-6) for w in (model.grams, model.words, model.moves)]
    for _ in range(rounds):
        gamma, pairs, _ = marginals(word_scores(model, list(map(str, kinds)))[word], lengths, model.moves)
        off = np.stack([np.bincount(word, (truth - gamma)[:, j], len(kinds)) for j in range(k)], axis=1)
        spread = (off / sizes[:, None])[owner]
        by_gram = np.stack([np.bincount(at, spread[:, j], len(model.grams)) for j in range(k)], axis=1)
        by_word = np.stack([np.bincount(known, off[:, j], len(model.words)) for j in range(k)], axis=1)
        by_word[0] = 0
        for weight, slope, square, rate in zip(
            (model.grams, model.words, model.moves), (by_gram, by_word, seen - pairs), squares, (1.0, 0.2, 0.2)
        ):
            slope = slope / len(word) - 1e-6 * weight
            square += slope**2
            weight += (rate * slope / np.sqrt(square)).astype(np.float32)
    return model


def training_passages(docs: DataFrame, per_language: int = 400, chars: int = 1500) -> pd.DataFrame:
    """At most ``per_language`` passages of ``chars`` characters for each language, from rows of (text, lang).

    The documents and the places of the passages in them follow from hashes of
    the text. Rows without a language or text are left out.
    """
    draw = F.xxhash64("text")
    room = F.greatest(F.char_length("text") - chars, F.lit(0)) + 1
    rows = docs.filter("lang is not null and length(text) > 0").select(
        "lang", draw.alias("draw"), F.substring("text", F.pmod(draw, room).cast("int") + 1, F.lit(chars)).alias("text")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= per_language).select("lang", "text").toPandas()


def identify(model: Chain, texts: list[str | None], scores: dict[str, int], table: list[np.ndarray]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, score and certainty of each text. ``scores`` and ``table`` keep the evidence of words met before.

    The certainty is the mean over the words of each word's highest probability,
    whatever language that is for.
    """
    fresh: list[str] = []
    ids = []
    for text in texts:
        own = WORD.findall(text.lower()) if text else []
        for w in set(own).difference(scores):
            scores[w] = len(scores)
            fresh.append(w)
        ids.append(np.fromiter(map(scores.__getitem__, own), np.int32, len(own)))
    table += [word_scores(model, fresh[i : i + FRESH]) for i in range(0, max(1, len(fresh)), FRESH)]
    table[:] = [np.concatenate(table)]
    lengths = np.array([len(x) for x in ids])
    order = np.argsort(-lengths, kind="stable")
    means = np.zeros((len(texts), len(model.languages)), np.float32)
    certain = np.zeros(len(texts))
    filled = np.cumsum(lengths[order]) // MOST_WORDS
    for part in np.unique(filled):
        own = order[filled == part]
        if words := [ids[i] for i in own if lengths[i]]:
            gamma, _, means[own] = marginals(table[0][np.concatenate(words)], lengths[own], model.moves)
            some = own[lengths[own] > 0]
            certain[some] = np.add.reduceat(gamma.max(axis=1), np.cumsum(lengths[some]) - lengths[some]) / lengths[some]
    best = means.argmax(axis=1)
    names = [model.languages[j] if n else UNKNOWN for j, n in zip(best, lengths)]
    return names, np.clip(means.max(axis=1), 0, 1).astype(float), np.clip(certain, 0, 1)


def language_of(spark: SparkSession, model: Chain | None, text_col: str = "text") -> Column:
    """A column with the fields ``lang_pred``, ``score`` and ``certainty`` of each text.

    Texts that are null or without a letter get ``und``, score and certainty 0, as does
    every text when there was nothing to learn from (``model`` is None).
    """
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("certainty"))
    shared = spark.sparkContext.broadcast(vars(model))

    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, scores, table = Chain(**shared.value), {}, []
        for texts in batches:
            if len(scores) > MOST_WORDS:
                scores, table = {}, []
            names, score, certain = identify(model, list(texts), scores, table)
            yield pd.DataFrame({"lang_pred": names, "score": score, "certainty": certain})

    return F.pandas_udf(tidy(label), "lang_pred string, score double, certainty double")(text_col)


def with_language(docs: DataFrame, model: Chain | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` of ``language_of``, replacing columns of these names."""
    both = docs.withColumn("_found", language_of(docs.sparkSession, model, text_col))
    return both.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")


def fit(docs: DataFrame, seed: int = 0) -> Chain | None:
    """A field trained on a bounded sample of the rows (text, lang); None without any labelled text."""
    passages = training_passages(docs)
    languages = sorted(lang for lang in passages["lang"].unique() if passages["text"][passages["lang"] == lang].map(lambda text: bool(WORD.search(text))).any())
    return train(passages, languages, seed) if languages else None


def held_out(id_col: str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """True for the documents kept from training: those whose hashed id falls into one fold. A null id never does."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def identified_languages(docs: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents whose words are recognised with a certainty of at least ``least``, with unchanged columns.

    Text that switches between many languages stays: no language need lead.
    """
    found = docs.withColumn("_found", language_of(docs.sparkSession, fit(docs.filter(~held_out()))))
    return found.filter((F.col("_found.lang_pred") != UNKNOWN) & (F.col("_found.certainty") >= least)).drop("_found")


def language_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, from a field trained on three quarters of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit(docs.filter(~held_out()))
    return with_language(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
