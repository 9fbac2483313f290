"""Results that hold whatever the storage layout, the value range or the markup."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quire.functions.text import html_to_text
from quire.functions.vectors import quantize, z_value
from quire.operators.mixtures import topic_keywords
from quire.plans import modelling
from quire.streaming.jobs import _stream


def test_a_folder_table_is_streamed_with_files_added_later(spark, tmp_path):
    target = f"{tmp_path}/data/articles.parquet"
    read = lambda: (
        _stream(spark, f"{tmp_path}/data", "articles")
        .writeStream.format("parquet")
        .option("path", f"{tmp_path}/sink")
        .option("checkpointLocation", f"{tmp_path}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    for n, total in ((2, 2), (3, 5)):
        spark.range(n).write.mode("append").parquet(target)
        read()
        assert spark.read.parquet(f"{tmp_path}/sink").count() == total


def test_only_real_script_and_style_elements_are_removed(spark):
    cases = [
        ("a<script-x>b</script-x>c", "abc"), ("a<script>x</script foo>b", "ab"), ("a<style>x</style >b<br\\/>c", "ab c"),
        ("a<p-x>b", "ab"), ("a<script>never closed", "a"),
    ]
    rows = spark.createDataFrame(cases, "html string, text string").select(html_to_text(F.col("html")).alias("got"), "text")
    assert all(r.got == r.text for r in rows.collect())


def test_values_without_an_integer_give_a_null_key(spark):
    rows = spark.createDataFrame([(1, [0.5, 0.25]), (2, [float("nan"), 0.1]), (3, [1e15, 0.1])], "id int, v array<double>")
    keys = {r.id: r.z for r in rows.select("id", z_value(quantize(F.col("v")), 17).alias("z")).collect()}
    assert keys[1] is not None and keys[2] is None and keys[3] is None


def test_a_mixture_of_one_topic_has_one_keyword(spark):
    mixtures = spark.createDataFrame([(1, [1.0])], "articleid long, theta array<double>")
    labels = spark.createDataFrame([(0, "a,b")], "id int, terms string")
    assert [r.keywords for r in topic_keywords(mixtures, labels).collect()] == ["a,b"]


def test_scoring_with_a_saved_model_trains_nothing(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    path = modelling.saved_model_path(spark, root, "online")
    assert isinstance(modelling.scoring_model(spark, root, path), PipelineModel)
    monkeypatch.setattr(modelling, "train", None)
    assert modelling.infer_archive_topics(spark, root, model_path=path).count() > 0
