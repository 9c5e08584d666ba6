"""Preparation of a training corpus in stages.

Each stage works on all documents that the one before it kept, and its result is
stored before the next one starts, so that a restart loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.llm import bpe, exact_dedup, language, mixing, near_dedup
from batchflow.llm.queries import byte_pair_tokenizer
from batchflow.llm.storage import store
from batchflow.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the model recognises with confidence."""
    identified = language.identify(docs, language.train(docs, F.lit(True)))
    return identified.where("NOT lang_rejected").select(*[f"`{c}`" for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_equal_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_dedup.drop_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that source weights 5, 2, 1 hold."""
    weights = mixing.weights_in_turn(docs.select("source"), (5, 2, 1))
    return mixing.repeat_copies(mixing.mix_sources(docs, weights), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return bpe.encode_and_decode(docs, byte_pair_tokenizer())


STAGES = [
    ("language id", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_weights),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
