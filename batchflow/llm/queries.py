"""The operators of this package applied to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.llm import bpe, codes, exact_dedup, language, lexical, mixing, near_dedup, personal_data, pieces, repeats, search, toxicity
from batchflow.llm.storage import store
from batchflow.operators.joins import checked_broadcast
from batchflow.sources.tables import read_table


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1 takes from each document:
    ``doc_id, size, source_size, target, taken``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    weights = mixing.weights_in_turn(docs.select("source"), (5, 2, 1))
    return mixing.mix_sources(docs, weights).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its equal texts:
    ``doc_id, keep_id, group_size, kept, text_sha256``."""
    groups = exact_dedup.group_equal_texts(read_table(spark, tables_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def byte_pair_tokenizer() -> str:
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to byte-pair tokens and decoded again:
    ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The tokenizer is ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = bpe.encode_and_decode(docs, byte_pair_tokenizer())
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def in_part(column: str, parts: int, part: int) -> Column:
    """Whether a row falls in one of ``parts`` fixed parts by its id."""
    return F.crc32(F.col(column).cast("string")) % parts == part


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them:
    ``doc_id, held_out, lang_pred, score``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_part("doc_id", 4, 2)
    model = language.train(docs, ~held_out)
    return language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected")
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels:
    ``doc_id, held_out, score, predicted``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = in_part("doc_id", 5, 0)
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    scored = toxicity.score(docs.select("doc_id", "text", held_out.alias("held_out")), model, score_col="score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greedy word-piece length of every document: ``doc_id, pieces``.

    The vocabulary is that of ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pieces.count_pieces(docs, byte_pair_tokenizer()).select("doc_id", "pieces")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near-duplicates: ``doc_id, class_id``."""
    classes = near_dedup.group_near_copies(read_table(spark, tables_dir, "documents"))
    return classes.select(F.col("id").alias("doc_id"), "class_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that start
    earlier: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    left = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one, by the inner product
    of components in steps of 1/256: ``query_id, rank, vec_id, score``."""
    raw = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    # Infinite and undefined components become null, which leaves the vector out.
    finite = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256)))
    vectors = raw.select(F.col("vec_id").alias("id"), finite.alias("vector"))
    found = search.nearest_by_inner_product(vectors, vectors.where("id % 50 = 0"), 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best by shared terms:
    ``item_id, rank, doc_id, score``."""
    docs, items = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return lexical.rank_documents(docs, items, 10).withColumnRenamed("id", "doc_id")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A code of four bytes for every vector, with its error and that of its label:
    ``vec_id, code, error, label_error, codebooks_sha256``."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding")
    compressed, books = codes.compress_vectors(vectors)
    compressed = store(compressed, "vector-codes")
    per_label = store(compressed.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    same_label = compressed["label"].eqNullSafe(per_label["label"])
    return compressed.join(checked_broadcast(per_label), same_label).select(
        "vec_id",
        F.lower(F.concat_ws("", F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")))).alias("code"),
        "error",
        "label_error",
        F.lit(books.digest()).alias("codebooks_sha256"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: ``doc_id, n_email, n_ip, n_card, n_phone,
    base_sha256, spans``.

    Counts and digest cover what fixed patterns find, ``spans`` also what the random
    field adds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train(docs)).select("doc_id", "spans")
    certain = F.filter("spans", lambda s: s["certain"])

    def number(kind: str) -> Column:
        return F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(personal_data.written_out(certain), 256).alias("base_sha256"),
        personal_data.written_out(F.col("spans")).alias("spans"),
    )
