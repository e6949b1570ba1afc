from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from strata.llm import mixing


def targets_by_steps(sizes, weights, budget, repeats):
    """Share by weight, cut off what is above, share the rest again."""
    left, open_sources, out = sum(sizes.values()) * budget, dict(sizes), {}
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if left * weight[s] / total >= repeats * sizes[s]]
        if not full:
            return out | {s: left * weight[s] / total for s in open_sources}
        for s in full:
            out[s] = repeats * sizes[s]
            left -= out[s]
            del open_sources[s]
        if left <= 0:
            return out | {s: 0.0 for s in open_sources}
    return out


def mixed(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    documents, served = mixing.fair_mix(docs)
    taken = served.groupBy("__row").agg(F.sum("size").alias("taken"))
    return documents.join(taken, "__row", "left").na.fill(0, ["taken"]).collect()


def test_sources_get_their_targets(spark):
    # Made up for the test: one source with half of all words, a NULL source, empty and repeated rows.
    rows = [(i, "big", 50 + i % 7) for i in range(600)] + [(1000 + i, f"s{i % 5}", 40 + i % 11) for i in range(500)]
    rows += [(2000 + i, None, 60) for i in range(50)] + [(3000, "big", 0), (3000, "big", 0), (None, "Z", 10), (4000, "é", 30)]
    found = mixed(spark, rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert r.taken in (0, r.size, 2 * r.size)
    expected = targets_by_steps(sizes, (3, 1, 2), 1.5, 2)
    for r in found:
        assert r["__target"] == pytest.approx(expected[r.source])
        assert abs(taken[r.source] - expected[r.source]) <= 70
    assert len(found) == len(rows)


def test_reruns_agree_and_pipeline_columns_stay(spark):
    # Made up for the test: a column that has the name of one of the operator's own.
    rows = [(i, "x y " * (i % 9), f"s{i % 3}", "t") for i in range(200)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, target string")
    first, second = (sorted(map(str, mixing.mix_documents(d).collect())) for d in (docs, docs.repartition(5)))
    assert first == second
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mix_documents(docs.limit(0)).count() == 0
