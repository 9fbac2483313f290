"""Continuous jobs with Structured Streaming.

Both jobs read their input table as a file stream, keep their progress (and
state) in a checkpoint folder, and write to a sink exactly once, so a job
stopped at any point resumes from its checkpoint without losing or
repeating a row.  Each micro-batch runs through the same code as a whole
table, with a dictionary that is prepared once per run, and is written to the sink
partition named by its batch id, which a replay overwrites.

* ``stream_score_articles``: articles are scored as they arrive.
* ``stream_recommend_requests``: retried requests are dropped with a
  streaming ``dropDuplicates`` on ``request_id`` (its state remembers every
  id, because a retry may come arbitrarily late); the others are answered.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.segment import Segmenter, as_segmenter
from quire.plans import modelling
from quire.plans.neighbors import usable_mixtures
from quire.plans.recommend import neighbours_of_requests, request_mixtures, with_keywords
from quire.runtime import freeze, scratch_path
from quire.sources.catalog import table

RECOMMENDATION_SCHEMA = (
    "request_id bigint, articleid bigint, neighbours string, keywords string, result string, batch_id bigint"
)
SCORE_SCHEMA = "articleid bigint, appid int, theta string, batch_id bigint"


def _read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The sink's rows; an empty result when no micro-batch has written anything yet."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` as a file stream: all files of the folder ``NAME.parquet``, or that single file."""
    reader = spark.readStream.schema(table(spark, root, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.parquet(path.toString())
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _model_of_stream(spark: SparkSession, root: str, work: str, model_path: str | None) -> PipelineModel:
    """The given model, else the one that the stream's work folder keeps from its first start."""
    own = f"{work}/model"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{own}/metadata/_SUCCESS")
    if not model_path and not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        modelling.saved_model_path(spark, root, path=own)
    return PipelineModel.load(model_path or own)


def _write_batches(stream: DataFrame, answer: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str):
    """Start writing what ``answer`` makes of each micro-batch to its partition of ``sink``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            answer(batch)
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(sink)
        )

    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def score_articles_stream(
    model: PipelineModel, articles: DataFrame, dictionary: DataFrame | Segmenter, sink: str, checkpoint: str
):
    """Start scoring a stream of articles into a Parquet sink; returns the running query."""
    segment = as_segmenter(dictionary)
    return _write_batches(articles, lambda batch: modelling.score_article_rows(model, batch, segment), sink, checkpoint)


def stream_score_articles(
    spark: SparkSession, root: str, work_dir: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Score the article table as a stream until it is consumed; returns the sink's rows."""
    work = (work_dir or scratch_path(spark, "stream-score")).rstrip("/")
    model = _model_of_stream(spark, root, work, model_path)
    query = score_articles_stream(
        model, _stream(spark, root, "articles"), table(spark, root, "seg_dictionary"), f"{work}/sink", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return _read_sink(spark, f"{work}/sink", SCORE_SCHEMA).drop("batch_id")


def recommend_requests_stream(
    model: PipelineModel,
    requests: DataFrame,
    dictionary: DataFrame | Segmenter,
    archive_points: DataFrame,
    labels: DataFrame,
    sink: str,
    checkpoint: str,
):
    """Start answering a stream of requests; returns the running query."""
    segment = as_segmenter(dictionary)

    def answer(batch: DataFrame) -> DataFrame:
        queries = request_mixtures(model, batch, segment)
        return with_keywords(neighbours_of_requests(queries, archive_points), queries, labels)

    return _write_batches(requests.dropDuplicates(["request_id"]), answer, sink, checkpoint)


def stream_recommend_requests(
    spark: SparkSession, root: str, work_dir: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Answer the request table as a stream until it is consumed; returns the sink's rows."""
    work = (work_dir or scratch_path(spark, "stream-recommend")).rstrip("/")
    model = _model_of_stream(spark, root, work, model_path)
    archive_points = freeze(usable_mixtures(spark, root).select("id", "vec"))
    query = recommend_requests_stream(
        model,
        _stream(spark, root, "article_requests"),
        table(spark, root, "seg_dictionary"),
        archive_points,
        table(spark, root, "topics_5word"),
        f"{work}/sink",
        f"{work}/checkpoint",
    )
    query.awaitTermination()
    return _read_sink(spark, f"{work}/sink", RECOMMENDATION_SCHEMA).drop("batch_id")
