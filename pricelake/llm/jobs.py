"""Corpus jobs over the tables of a data folder; each takes ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import (
    collocations,
    hidden_markov,
    kneser_ney,
    language,
    lines,
    near_duplicates,
    neighbours,
    packing,
    repeats,
    sentence_pieces,
    tiling,
    token_alignment,
    toxicity,
)
from pricelake.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_tokenizer_path() -> str:
    return tokenizer_path(WORD_TOKENIZER)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: where each piece lies, without its ids."""
    return packing.pack(read_table(spark, root, "documents"), word_tokenizer_path(), keep_ids=False).drop("ids")


def fold(doc_id: str | Column, folds: int) -> Column:
    """The number from 0 to ``folds - 1`` that decides whether a document is held out."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score per document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = toxicity.train_toxicity(docs, labels, fold("doc_id", 5) != 0)
    scored = docs.select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id",
        F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def lines_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that ten or more sites share."""
    docs = read_table(spark, root, "documents")
    return lines.drop_boilerplate(docs).select("doc_id", "source", "line_count", "lines_removed", "text")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents")
    known = language.learn_languages(docs, fold("doc_id", 3) != 1)
    return language.identify_language(docs, known).select(
        "doc_id",
        F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
        "sure",
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains most of a benchmark item, with the item."""
    return tiling.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near duplicates by pairs of neighbouring words."""
    docs = read_table(spark, root, "documents")
    return near_duplicates.near_duplicates(docs, shingle_words=2).drop("text_hash")


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely a language model finds every document, learned from six sevenths of them."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    scores = hidden_markov.score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's perplexity under a model of the well-rated ones, and whether to keep it."""
    rated = read_table(spark, root, "labels").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return kneser_ney.judge_quality(read_table(spark, root, "documents"), rated.where("quality = 1"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without passages of 200 bytes that occur twice."""
    return repeats.remove_repeats(read_table(spark, root, "documents"), keep_bytes=False).drop("kept")


def sentence_piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document's sentence pieces and the text they decode to, as digests."""
    return sentence_pieces.round_trip(read_table(spark, root, "documents"), tokenizer_path(PIECE_TOKENIZER))


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How well every document's tokens by two tokenizers match, judged by the whole corpus."""
    docs = read_table(spark, root, "documents")
    return token_alignment.align_tokens(docs, tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stay together most."""
    return collocations.collocations(read_table(spark, root, "documents"))
