"""From raw documents to token ids: the cleaning steps of a training corpus in order.

Each stage takes ``(spark, docs, folder)``, works on all documents that the stage before
it kept, and returns those it keeps with their columns unchanged; the last returns
token ids.  Document ids are unique, but rows may have been loaded twice.  Null and empty texts never reach the end: they
have no language.  ``folder`` holds the tables that stages learn from or compare with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm import byte_bpe, decontamination, language, quality, simhash
from adlens.llm.queries import GOOD_SCORE, tokenizer_file
from adlens.session import new_path
from adlens.sources.tables import read_table

#: Least share of a document that its main language must have.
MAIN_LANGUAGE_SHARE = 0.5
#: Words that a benchmark item has at least for a document that holds it to go.
LEAST_ITEM_WORDS = 5


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that the quality network, fitted to ``labels``, finds bad."""
    network = quality.train_on(docs, read_table(spark, base_dir, "labels"))
    return docs.where(quality.quality_column("text", network) >= GOOD_SCORE)


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents without a language or without a main one."""
    found = language.language_column("text", language.train_on(docs))
    return docs.where((found["lang"] != language.UNDETERMINED) & (found["score"] >= MAIN_LANGUAGE_SHARE))


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps of each group of near-duplicates the document with the smallest id, and of
    rows with the same id the one whose other columns, in their order, sort first."""
    copies = simhash.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    same_id = Window.partitionBy("doc_id").orderBy(*[c for c in docs.columns if c != "doc_id"])
    kept = docs.join(copies, "doc_id", "left_anti")
    # The filter on nothing but the place lets Spark cut repeats before it shuffles them.
    row = F.struct(*[F.col(c) for c in docs.columns]).alias("_row")
    first = kept.where("doc_id is not null").select("doc_id", row, F.row_number().over(same_id).alias("_place")).where("_place = 1")
    return first.select("_row.*").unionByName(kept.where("doc_id is null"))


def drop_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that hold passages of ``benchmark`` items.  Items of a few words, such
    as a bare "Yes.", stand in many clean documents and say nothing about them."""
    benchmark = read_table(spark, base_dir, "benchmark")
    found = decontamination.leaks(docs, benchmark, least_words=LEAST_ITEM_WORDS).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives its text again."""
    bpe = byte_bpe.load_bpe(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode_documents(docs.select("doc_id", "text"), bpe)
    return encoded.select("doc_id", "n_tokens", "token_ids", F.col("decoded").eqNullSafe(F.col("text")).alias("round_trips"))


STAGES = [
    ("quality classifier", keep_good),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_copies),
    ("benchmark decontamination", drop_leaks),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to ``documents``.  Each result is written to the shared folder
    and read again, so a lost executor never sets the work back to the start."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        path = new_path(spark, "corpus")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
