"""Systematic sampling of sources: targets, closeness and reruns."""

import pytest
from pyspark.sql import functions as F

from adlens.llm import mixing

DOCS = "doc_id long, text string, source string"


def naive_targets(sizes, weights, most):
    """Shares the words out again and again until no source is above its limit."""
    target, full, left = dict.fromkeys(sizes, 0.0), set(), float(sum(sizes.values()))
    while left > 1e-9:
        free = {s: weights[s] for s in sizes if s not in full}
        for s, w in free.items():
            target[s] += left * w / sum(free.values())
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in free)
        for s in free:
            if target[s] >= most * sizes[s]:
                target[s] = most * sizes[s]
                full.add(s)
    return target


def test_targets_share_the_excess_by_weight(spark):
    sizes = {"a": 1, "b": 40, "c": 2, "d": 1000, "e": 30, "f": 5}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5, "e": 2, "f": 1}
    sources = spark.createDataFrame([(s, sizes[s], float(weights[s])) for s in sizes], "source string, source_size long, weight double")
    got = {r["source"]: r["target"] for r in mixing.with_targets(sources, 3.0).collect()}
    assert got == pytest.approx(naive_targets(sizes, weights, 3.0))
    assert sum(got.values()) == pytest.approx(sum(sizes.values()))
    with pytest.raises(ValueError):
        mixing.with_targets(sources, 0.5)


def test_mix_comes_near_its_targets_and_reruns_agree(spark):
    rows = [(i, "w " * (i * 7919 % 97 + 1), "big" if i % 3 else f"s{i % 5}") for i in range(600)]
    rows += [(9000, None, None), (9001, "one two", None), (9002, None, "silent"), (1, "w " * 5, "big")]
    docs = spark.createDataFrame(rows, DOCS).withColumns({"size": F.lit("x"), "line": F.lit(1), "copies": F.lit(None)})
    mixed = mixing.mix(docs)
    got = mixed.collect()
    assert sorted(mixed.columns) == ["copies", "doc_id", "size", "source_size", "target"]
    assert len(got) == len(rows) and all(0 <= r["copies"] <= 3 for r in got)
    of = {(i, text): source for i, text, source in rows}
    for source in {s for *_, s in rows}:
        own = [r for r in got if of.get((r["doc_id"], "w " * r["size"]), of.get((r["doc_id"], None), None)) == source]
        taken, longest = sum(r["copies"] * r["size"] for r in own), max(r["size"] for r in own)
        assert abs(taken - own[0]["target"]) <= longest, source
    again = mixing.mix(docs.repartition(5, "text"))
    assert sorted(again.collect()) == sorted(got)


def test_mixed_corpus_holds_each_document_as_often_as_planned(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (2, "d", "y"), (3, None, None)], DOCS)
    mixed = mixing.mix(docs, weights=(1, 9))
    often = {r["doc_id"]: r["copies"] for r in mixed.collect()}
    corpus = mixing.repeated(docs, mixed)
    assert corpus.columns == docs.columns
    assert sorted(r["doc_id"] for r in corpus.collect()) == sorted(i for i, n in often.items() for _ in range(n))
    assert often[2] == 3  # may not give more than three times its one word


def test_empty_and_wordless_tables(spark):
    assert mixing.mix(spark.createDataFrame([], DOCS)).collect() == []
    only = mixing.mix(spark.createDataFrame([(1, "", "x"), (2, None, None)], DOCS)).collect()
    assert [(r["size"], r["target"], r["size"] * r["copies"]) for r in only] == [(0, 0.0, 0)] * 2
