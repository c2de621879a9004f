"""A training corpus from raw documents, stage by stage.

Every stage takes the documents that the one before kept and returns documents
with the same columns; the last returns their piece ids. Each result is written
as Parquet and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from casebook.llm.language_id import identified_languages
from casebook.llm.pii_surrogates import session_key, without_personal_data
from casebook.llm.piece_viterbi import encoded_documents
from casebook.llm.simhash_dedup import drop_near_copies
from casebook.llm.source_mix import mix_documents
from casebook.llm.tables import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a recognisable language."""
    return identified_languages(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near-copies."""
    return drop_near_copies(docs, words=4, max_bits=4)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts surrogates in the place of personal data."""
    return without_personal_data(docs, session_key(spark)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source's documents up to its share, repeating those of small sources."""
    return mix_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the texts as piece ids."""
    return encoded_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("personal data surrogates", replace_personal_data),
    ("mixing sources", mix_sources),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The piece ids of the documents in ``sf_dir`` that pass all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
