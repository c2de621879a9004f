"""SentencePiece encoding and decoding with the pieces of a given model.

An Aho-Corasick automaton over the pieces reads a text once. At each position it
reports every piece that ends there, and each relaxes the best path of the text
up to that position; the best path is then read backwards. Characters without a
piece become byte pieces, so decoding returns the exact text.

Where scores are log-probabilities, the best path has the highest sum. The scores
of a byte-pair model are the order of its merges, which do not add up. There the
best path up to a position ends in the one piece that merging would leave after
the piece before it, so the ids are those that the model was trained on.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from heapq import merge
from itertools import repeat
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.tables import tidy

SPACE = "▁"
#: Encoded words kept for reuse by each task.
KEPT_WORDS = 100_000
#: Pairs of pieces of which each task keeps whether they stay apart.
KEPT_PAIRS = 200_000
#: Bytes of text that a task encodes before it hands on their ids; a longer text goes alone.
TEXT_BYTES = 2_000_000


def last_cut(piece: str, scores: dict[str, float]) -> int:
    """Where the two parts met whose merge made ``piece`` out of its characters; 0 for a character or a piece never made."""
    parts, cut = list(piece), 0
    while len(parts) > 1:
        made = [scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        at = made.index(max(made))
        if made[at] == -np.inf:
            return 0
        cut = len(parts[at])
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return cut


def read_pieces(model_file: str) -> dict:
    """Pieces with score and id, the ids of the byte pieces, the bytes that each id stands for, and for a byte-pair model the cuts of its pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces, byte_ids, meaning = [], [0] * 256, []
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            meaning.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            meaning.append(b"")
        else:
            pieces.append((piece, model.get_score(i), i))
            meaning.append(piece.replace(SPACE, " ").encode())
    scores = {piece: score for piece, score, _ in pieces}
    cuts = None
    # Merges are numbered 0, -1, -2, ... in their order.
    if len(pieces) > 1 and all(score == int(score) for score in scores.values()):
        cuts = {piece: cut for piece in scores if (cut := last_cut(piece, scores)) or len(piece) == 1}
        pieces = [x for x in pieces if x[0] in cuts]
    return {"pieces": pieces, "byte_ids": byte_ids, "meaning": meaning, "cuts": cuts}


def joined_characters(pieces: list[str]) -> set[str]:
    """The characters that pieces join to the most joined one, directly or through others: in the usual models the Latin letters."""
    beside: dict[str, set[str]] = {}
    for piece in pieces:
        for char in piece:
            beside.setdefault(char, set()).update(piece)
    joined: set[str] = set()
    new = {max(beside, key=lambda char: (len(beside[char]), char))} if beside else set()
    while new:
        joined |= new
        new = set().union(*map(beside.__getitem__, new)) - joined
    return joined


class Encoder(dict):
    """Ids of words as the bytes of an int32 array, encoded when first met.

    No piece of the usual models continues after a space mark that follows
    another character, or from letters to punctuation. So words can be encoded
    on their own, and a word is the same one before a comma and before a full
    stop; with other models the whole text may be one word.
    """

    def __init__(self, pieces: list[tuple[str, float, int]], byte_ids: list[int], cuts: dict[str, int] | None = None) -> None:
        self.scores = {piece: score for piece, score, _ in pieces}
        self.names = {i: piece for piece, _, i in pieces}
        self.cuts = cuts
        self.apart: dict[tuple[int, int], bool] = {}
        self.singles = {piece: (1, score, i) for piece, score, i in pieces if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, score, i in pieces:
            # Merging leaves a character alone wherever no longer piece fits, so it needs no search.
            if cuts is None or len(piece) > 1:
                self.automaton.add_word(piece, (len(piece), score, i))
        if len(self.automaton):
            self.automaton.make_automaton()
        self.byte_ids = byte_ids
        self.alone = (1, min((score for _, score, _ in pieces), default=0.0) - 10, -1)
        inner = [piece.lstrip(SPACE) for piece in self.scores]
        letters = re.escape("".join(sorted(joined_characters(inner))))
        parts = f"[{letters}]+|[^{SPACE}{letters}]+" if letters else f"[^{SPACE}]+"
        self.words = re.compile(r"(?s:.+)" if any(SPACE in piece for piece in inner) else f"{SPACE}*(?:{parts})|{SPACE}+")

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two pieces standing.

        Their merges are undone from the last one back. The border goes if the
        parts that touch it at some time would merge before the merge undone last.
        """
        a, b, undone = self.names[left], self.names[right], -np.inf
        while self.scores.get(a + b, -np.inf) <= undone:
            if not self.cuts[a] and not self.cuts[b]:
                return True
            if self.cuts[a] and (not self.cuts[b] or self.scores[a] < self.scores[b]):
                undone, a = self.scores[a], a[self.cuts[a] :]
            else:
                # Of equal merges the one further left comes first, here that at the border.
                undone, b = self.scores[b] - 0.5, b[: self.cuts[b]]
        return False

    def merged_path(self, word: str) -> list[tuple[int, float, int]]:
        """The piece that merging leaves last in each beginning of ``word``."""
        last, apart = [self.alone, *map(self.singles.get, word, repeat(self.alone))], self.apart
        done = 0
        for end, piece in self.automaton.iter(word) if len(self.automaton) else ():
            if end < done:
                continue
            left = last[end + 1 - piece[0]][2]
            # Nothing merges with the start of the word or with a character that has no piece.
            if left >= 0:
                pair = left, piece[2]
                fits = apart.get(pair)
                if fits is None:
                    if len(apart) >= KEPT_PAIRS:
                        apart.clear()
                    fits = apart[pair] = self.stay_apart(*pair)
                if not fits:
                    continue
            done = end + 1
            last[done] = piece
        return last

    def scored_path(self, word: str) -> list[tuple[int, float, int]]:
        """The last piece of the cut with the highest sum of scores, for each beginning of ``word``."""
        found = self.automaton.iter(word) if len(self.automaton) else ()
        if not self.singles.keys() >= set(word):
            without = ((at, self.alone) for at, char in enumerate(word) if char not in self.singles)
            found = merge(found, without, key=itemgetter(0))
        best, last = [0.0] + [float("-inf")] * len(word), [self.alone] * (len(word) + 1)
        for end, piece in found:
            end += 1
            total = best[end - piece[0]] + piece[1]
            if total > best[end]:
                best[end], last[end] = total, piece
        return last

    def __missing__(self, word: str) -> bytes:
        last = self.scored_path(word) if self.cuts is None else self.merged_path(word)
        ids: list[int] = []
        at = len(word)
        while at:
            length, _, i = last[at]
            if i >= 0:
                ids.append(i)
            else:
                char = word[at - 1].replace(SPACE, " ").encode("utf-8", "surrogatepass")
                ids += [self.byte_ids[b] for b in reversed(char)]
            at -= length
        packed = array("i", ids[::-1]).tobytes()
        if len(self) >= KEPT_WORDS:
            self.clear()
        if len(word) < 100:
            self[word] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, with a space put before it. A space mark in the text itself becomes byte pieces."""
        parts = []
        for k, part in enumerate((" " + text if text else "").split(SPACE)):
            if k:
                parts.append(np.array([self.byte_ids[b] for b in SPACE.encode()], np.int32).tobytes())
            parts += map(self.__getitem__, self.words.findall(part.replace(" ", SPACE)))
        return np.frombuffer(b"".join(parts), np.int32)


def decode(ids: np.ndarray, meaning: list[bytes]) -> str:
    """The text of ids; the space that encoding put before it is dropped."""
    return b"".join(map(meaning.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def encoded(docs: DataFrame, model: dict) -> DataFrame:
    """doc_id, piece_ids and exact (decoding gives back the text) for rows of (doc_id, text).

    The ids are null for a null text and empty for an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, meaning = Encoder(shared.value["pieces"], shared.value["byte_ids"], shared.value["cuts"]), shared.value["meaning"]
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            starts = np.flatnonzero(np.diff(sizes // TEXT_BYTES, prepend=-1)) if len(batch) else []
            for part in (batch.slice(a, b - a) for a, b in zip(starts, [*starts[1:], len(batch)])):
                texts = part["text"].to_pylist()
                ids = [None if t is None else encoder.encode(t) for t in texts]
                exact = [t is None or decode(x, meaning) == t for t, x in zip(texts, ids)]
                columns = [part["doc_id"], pa.array(ids, pa.list_(pa.int32())), pa.array(exact)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece_ids", "exact"])

    return docs.select("doc_id", "text").mapInArrow(tidy(encode), "doc_id long, piece_ids array<int>, exact boolean")


def decoded(rows: DataFrame, model: dict) -> DataFrame:
    """``rows`` with ``decoded``, the text of ``piece_ids``."""
    shared = rows.sparkSession.sparkContext.broadcast(model["meaning"])

    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield pd.Series([None if x is None else decode(x, shared.value) for x in ids], dtype=object)

    return rows.withColumn("decoded", F.pandas_udf(text_of, "string")("piece_ids"))


def encoded_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id, piece_ids, n_pieces and whether decoding gives back the text.

    ``model_file`` defaults to piece_bpe_32k.model in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    model = read_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded(docs, model).select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "exact")


def piece_encoding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document's whole text."""
    return encoded_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
