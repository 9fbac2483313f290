"""Jobs that train, score, publish and recommend keep the laws that tie their outputs together."""

from __future__ import annotations

import csv
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.functions.vectors import quantize
from quire.plans import archive, corpus, modelling, neighbors, recommend, tables
from quire.sinks import versions
from quire.sources import jdbc
from quire.sources.text import read_vocabulary

from .brute_force import brute_force_knn

TOPICS = 20


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module", autouse=True)
def trained_once():
    """Jobs with the same settings share a model here, as training is what takes the time."""
    known, train = {}, modelling.train

    def shared(spark, root, algorithm="em", **options):
        key = (root, algorithm, *sorted(options.items()))
        if key not in known:
            known[key] = train(spark, root, algorithm, **options)
        return known[key]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(modelling, "train", shared)
        yield


@pytest.fixture(scope="module")
def model_path(spark, root, tmp_path_factory):
    return modelling.saved_model_path(spark, root, path=str(tmp_path_factory.mktemp("model") / "m"))


def _is_mixture(theta) -> bool:
    return len(theta) == TOPICS and (not any(theta) or abs(sum(theta) - 1) < 1e-9)


def test_training_figures(spark, root):
    lines = spark.read.parquet(f"{root}/train_lines.parquet").count()
    found = modelling.average_log_likelihood(spark, root).first()
    assert found.n_docs == lines and found.avg_log_likelihood < 0
    thetas = modelling.training_mixtures(spark, root).collect()
    assert len(thetas) == lines and all(_is_mixture(r.theta) for r in thetas)


def test_topic_terms_labels_and_report_agree(spark, root, tmp_path):
    described = {(r.topic, r["rank"]): r for r in modelling.describe(spark, root).collect()}
    assert len(described) == 10 * TOPICS
    weights = {}
    for r in modelling.fit_topics_em(spark, root).collect():
        weights.setdefault(r.topic, []).append((-r.weight, r.term_id, r.term))
    for topic, rows in weights.items():
        assert [described[topic, n].term for n in range(1, 11)] == [term for _, _, term in sorted(rows)[:10]]
    labels = {r.id: r.terms for r in modelling.label_topics(spark, root).collect()}
    assert labels == {t: ",".join(described[t, n].term for n in range(1, 6)) for t in range(TOPICS)}

    lines = {r.line_no: r.line for r in modelling.topic_report(spark, root, str(tmp_path / "report")).collect()}
    assert sorted(lines) == list(range(11 * TOPICS)) and lines[11] == "TOPIC 1"
    assert lines[12] == f"{described[1, 1].term}\t{described[1, 1].weight}"
    stored = "".join(f.read_text() for f in sorted((tmp_path / "report").glob("part-*")))
    assert stored == "".join(lines[n] + "\n" for n in sorted(lines))


def test_training_report_has_the_corpus_figures(spark, root, tmp_path):
    assert modelling.train_and_report(spark, root, output_dir=str(tmp_path)).count() == 11 * TOPICS
    part = next(Path(tmp_path / "summary").glob("part-*"))
    figures = dict(list(csv.reader(part.open()))[1:])
    summary = corpus.training_corpus_summary(spark, root).first().asDict()
    assert {name: int(figures[name]) for name in summary} == summary
    assert float(figures["prepare_seconds"]) > 0 and float(figures["train_seconds"]) > 0
    assert float(figures["avg_log_likelihood"]) == modelling.average_log_likelihood(spark, root).first().avg_log_likelihood


def test_published_topics(spark, root, tmp_path):
    rows = {r.id: r for r in modelling.train_and_publish(spark, root, output_dir=str(tmp_path)).collect()}
    assert sorted(rows) == list(range(TOPICS))
    for r in rows.values():
        pairs = r.terms[1:-1].split("),(")
        assert len(pairs) == 20 and r.label == ",".join(p.rsplit(",", 1)[0] for p in pairs[:5])
    stored = {r.id: r.terms for r in spark.read.parquet(str(tmp_path / "topics_5word")).collect()}
    assert stored == {i: r.label for i, r in rows.items()}
    terms = {r.term_id for r in modelling.load_model(spark, root, str(tmp_path / "model")).collect()}
    assert terms == set(range(len(terms)))

    target = str(tmp_path / "table")
    for n in (1, 2):  # each run appends
        assert modelling.publish_topics(spark, root, target).count() == n * TOPICS
        assert modelling.publish_topic_labels(spark, root, target + "-labels").count() == n * TOPICS


def test_scoring_jobs_cover_their_corpus(spark, root, model_path, tmp_path):
    keyed = corpus.read_keyed_corpus(spark, root).count()
    scored = modelling.score_history(spark, root, str(tmp_path / "history"), model_path).collect()
    assert len(scored) == keyed and all(_is_mixture(r.theta) for r in scored)
    assert spark.read.text(str(tmp_path / "history" / "lines")).count() == keyed
    assert modelling.train_and_score(spark, root, output_dir=str(tmp_path / "second")).count() == keyed

    with_content = archive.select_archived_articles(spark, root).count()
    location = str(tmp_path / "articles")
    for n in (1, 2):  # only what a run adds is returned
        rows = modelling.score_articles(spark, root, location, model_path).collect()
        assert len(rows) == with_content and spark.read.parquet(location).count() == n * with_content
    assert all(_is_mixture([float(v) for v in r.theta.split(",")]) for r in rows)
    assert archive.prepare_training_corpus(spark, root, output_dir=str(tmp_path / "lines")).count() == with_content


def test_recommendations_are_the_nearest_articles(spark, root, model_path):
    found = recommend.recommend(spark, root, model_path).collect()
    model = modelling.scoring_model(spark, root, model_path)
    requests, words = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("article_requests", "seg_dictionary"))
    queries = recommend.request_mixtures(model, requests, words).select("request_id", quantize(F.col("theta")).alias("q")).collect()
    points = neighbors.usable_mixtures(spark, root).collect()
    expected = brute_force_knn(
        np.array([p.vec for p in points]), [p.id for p in points], [q.q for q in queries], [q.request_id for q in queries], 5
    )
    assert sorted((r.request_id, r["rank"], r.related_id) for r in found) == sorted(row[:3] for row in expected)

    listed = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        listed.setdefault(r.request_id, []).append(str(r.related_id))
    worded = recommend.recommend_with_keywords(spark, root, model_path).collect()
    assert {r.request_id: r.neighbours for r in worded} == {i: ",".join(ids) for i, ids in listed.items()}
    assert all(r.result == f"{r.neighbours}:{r.keywords}" for r in worded)


def test_requests_are_segmented_once(spark, model_path):
    seen = spark.sparkContext.accumulator(0)
    counted = F.udf(lambda text: seen.add(1) or text, "string", useArrow=False)
    requests = spark.createDataFrame([(i, i, "<p>国王</p>") for i in range(7)], "request_id long, articleid long, content string")
    model = modelling.scoring_model(spark, "", model_path)
    recommend.request_mixtures(model, requests, lambda rows, text, out: rows.withColumn(out, counted(text))).collect()
    assert seen.value == 7


def test_replaced_recommendations_hold_one_run(spark, root, model_path, tmp_path):
    runs = [sorted(r.recommend_article for r in recommend.replace_recommendations(spark, root, str(tmp_path / "t"), model_path).collect()) for _ in "ab"]
    assert runs[0] == runs[1] and len({r.split(":")[0] for r in runs[0]}) == len(runs[0]) > 0


def test_related_documents(spark, data_dir):
    rows = recommend.related_documents_with_keywords(spark, f"{data_dir}/sf0.001").collect()
    lists = {}
    for r in rows:
        assert r.related_id != r.doc_id and len(r.keywords.split(",")) == 10
        lists.setdefault(r.doc_id, []).append((r["rank"], r.distance, r.related_id))
    for found in lists.values():
        assert [n for n, _, _ in sorted(found)] == [1, 2, 3, 4, 5]
        assert [row[1:] for row in sorted(found)] == sorted(row[1:] for row in found)


def test_z_order_index_is_sorted(spark, root, tmp_path):
    rows = neighbors.build_z_order_index(spark, root, output_dir=str(tmp_path / "index")).collect()
    size = neighbors.usable_mixtures(spark, root).count()
    for shift in range(neighbors.N_SHIFTS):
        own = sorted((r.position, r.z, r.articleid) for r in rows if r.shift == shift)
        assert [p for p, _, _ in own] == list(range(1, size + 1)) and [r[1:] for r in own] == sorted(r[1:] for r in own)


def test_merged_mixtures_are_found_in_the_target(spark, root, model_path, tmp_path):
    target = str(tmp_path / "mixtures")
    rows = lambda df: {r.articleid: tuple(r) for r in df.collect()}
    first = rows(tables.upsert_article_topics(spark, root, target, model_path))
    assert rows(versions.newest(spark, target)) == first
    assert rows(tables.upsert_article_topics(spark, root, target, model_path)) == first
    assert len(first) == archive.latest_versions(spark, root).where("content is not null").count()


def test_appended_rows_are_read_back(spark, tmp_path):
    path = str(tmp_path / "table")
    assert jdbc.append_rows(spark.range(3), path).count() == 3
    assert sorted(r.id for r in jdbc.append_rows(spark.range(2, 4), path).collect()) == [2, 3]
    assert spark.read.parquet(path).count() == 5


def test_vocabulary_terms_may_hold_any_character(spark):
    terms = ["a", "b,c", "(d)", "e f", "g\u0085h", "i\nj", ""]
    lines = spark.createDataFrame([(f"({t},{i})",) for i, t in enumerate(terms)], "line string")
    assert {r.term_id: r.term for r in read_vocabulary(lines).collect()} == dict(enumerate(terms))


def test_training_reads_text_files_and_takes_options(spark, root, tmp_path):
    lines = spark.createDataFrame([("aa bb cc",), ("xx yy zz",)] * 20, "line string")
    lines.coalesce(2).write.text(str(tmp_path / "corpus"))
    found = modelling.train(
        spark, root, paths=str(tmp_path / "corpus"), k=2, max_iter=2, topic_concentration=1.2, checkpoint_interval=5
    )
    assert found.n_docs == 40 and found.lda.getTopicConcentration() == 1.2
    assert {r.term for r in found.vocabulary.collect()} == {"aa", "bb", "cc", "xx", "yy", "zz"}
