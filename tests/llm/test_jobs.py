"""The corpus jobs and the pipeline over whole tables, the odd ones included."""

import pytest

import corpus_pipeline
from adlens.llm import queries
from adlens.sources.tables import read_table
from tests import support

PER_DOCUMENT = [
    queries.near_duplicate_groups, queries.document_languages, queries.document_quality, queries.document_token_counts,
    queries.document_token_ids, queries.document_likelihoods,
]


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda j: j.__name__)
def test_every_document_gets_one_row(spark, odd_dir, job):
    got = job(spark, odd_dir).toPandas()
    ids = {r["doc_id"] for r in read_table(spark, odd_dir, "documents").select("doc_id").collect()}
    assert len(got) == len(ids) and set(got["doc_id"]) == ids
    assert not got.drop(columns=["languages", "proportions"], errors="ignore").isna().any().any()


def test_models_hold_on_rows_they_did_not_learn_from(spark):
    base = support.data_dir("sf0.01")
    held = "held_out"
    languages = queries.document_languages(spark, base).where(held).join(read_table(spark, base, "documents"), "doc_id").toPandas()
    assert (languages["lang_pred"] == languages["lang"]).mean() > 0.98
    quality = queries.document_quality(spark, base).where(held).join(read_table(spark, base, "labels"), "doc_id").toPandas()
    assert (quality["predicted"] == quality["quality"]).mean() > 0.9
    likelihoods = queries.document_likelihoods(spark, base).where(held).toPandas()
    assert likelihoods["score"].sum() > likelihoods["base_score"].sum()


def test_one_row_of_each_group_of_copies_stays(spark):
    text, other = "one two three four five six seven eight", "nothing here is like what stands in the first of these texts"
    rows = [(1, text, "b"), (1, text, "a"), (1, text, "a"), (2, text, "a"), (3, other, "a"), (3, other, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(map(tuple, corpus_pipeline.keep_one_of_copies(spark, docs, "").collect())) == [(1, text, "a"), (3, other, "a")]


def test_stages_keep_columns_and_the_end_reads_back(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == docs.columns and kept.count() <= docs.count()
    ids = corpus_pipeline.run(spark, odd_dir).toPandas()
    assert len(ids) > 500 and ids["round_trips"].all() and (ids["token_ids"].map(len) == 4 * ids["n_tokens"]).all()
