"""The corpus jobs over a folder of tables, one row per document, page or query.

Each takes ``(spark, folder)`` and applies one operator of this package to a whole
table.  Models learn from part of the ids only, so their quality can be read off the
rows marked ``held_out``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import (
    byte_bpe,
    decontamination,
    katz,
    language,
    main_text,
    mixing,
    quality,
    simhash,
    token_counts,
    vector_search,
    whitening,
)
from adlens.llm.folds import in_fold
from adlens.sources.tables import read_table

#: Score from which a document counts as good.
GOOD_SCORE = 0.7
#: Tokens that a model's context holds.
TOKEN_LIMIT = 2048


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main language, score and mixture of every document."""
    docs = read_table(spark, base_dir, "documents")
    held_out = in_fold("doc_id", 3, 1)
    model = language.train_on(docs.where(~held_out))
    found = language.language_column("text", model)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.languages", "found.proportions"
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is good text, and whether it passes."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = in_fold("doc_id", 4, 2)
    network = quality.train_on(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_column("text", network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it overflows a context."""
    counter = token_counts.load_counter(tokenizer_file("word_bpe_49k.json"))
    counted = read_table(spark, base_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count_column("text", counter).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    bpe = byte_bpe.load_bpe(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode_documents(read_table(spark, base_dir, "documents").select("doc_id", "text"), bpe)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, changed words allowed."""
    return decontamination.leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page and its length in code points."""
    pages = read_table(spark, base_dir, "pages")
    return pages.select("page_id", "url", main_text.main_text_column("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty nearest other vectors of every vector whose id is divisible by 20."""
    return vector_search.nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """How probable every document is to a word-pair model of the documents not held out."""
    held_out = in_fold("doc_id", 5, 1)
    found = katz.likelihoods(read_table(spark, base_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document belong in a mix that weighs sources 5, 2, 1 in turn."""
    mixed = mixing.mix(read_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 32 strongest whitened coordinates of every vector, from entries in 64ths."""
    vector = F.col("embedding").cast("array<double>")
    in_64ths = F.transform(vector, lambda c: F.floor(c * 64) + 1_000_000)
    embeddings = read_table(spark, base_dir, "embeddings").where(whitening.is_finite(vector))
    return whitening.whiten(embeddings.select("vec_id", in_64ths.alias("entries")), "vec_id", "entries")
