"""Jobs that read and write the service's database tables.

Each takes the folder of input tables plus, optionally, a target
``location`` (a ``jdbc:`` URL or a Parquet folder); without one, a fresh
folder below the session's checkpoint root is used.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.escapes import unescaped
from quire.functions.text import html_to_text
from quire.operators import topics as TM
from quire.operators.articles import article_text, latest_article_versions
from quire.operators.mixtures import dedupe_by_id, render_theta
from quire.plans import modelling
from quire.plans.corpus import keyed_corpus
from quire.runtime import collect_bounded, freeze, scratch_path, spread
from quire.sinks import versions
from quire.sinks.files import write_corpus
from quire.sources import jdbc
from quire.sources.catalog import table
from quire.sources.text import read_doc_topics

ARTICLE_SLICES = 10


def _articles_location(root: str) -> str:
    return f"{root.rstrip('/')}/articles.parquet"


def read_article_table(
    spark: SparkSession, root: str, location: str | None = None, properties: dict | None = None
) -> DataFrame:
    """Every row of the article table (over JDBC when ``location`` is a ``jdbc:`` URL)."""
    return jdbc.read_table(spark, location or _articles_location(root), "articles", properties)


def read_article_id_range(
    spark: SparkSession,
    root: str,
    lower: int | None = None,
    upper: int | None = None,
    slices: int = ARTICLE_SLICES,
    location: str | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Articles with ``lower <= articleid <= upper`` in ``slices`` parallel slices.

    Without bounds the table's own smallest and largest ids are used, so the
    whole table is read.
    """
    loc = location or _articles_location(root)
    if lower is None or upper is None:
        bounds = collect_bounded(
            jdbc.read_table(spark, loc, "articles", properties).agg(
                F.min("articleid").alias("lo"), F.max("articleid").alias("hi")
            ),
            1,
            "id bounds",
        )[0]
        lower = bounds.lo if lower is None else lower
        upper = bounds.hi if upper is None else upper
    if lower is None or upper is None:
        return jdbc.read_table(spark, loc, "articles", properties).limit(0)
    return jdbc.read_table_range(spark, loc, "articleid", lower, upper, slices, "articles", properties)


def append_latest_versions(
    spark: SparkSession, root: str, location: str | None = None, properties: dict | None = None
) -> DataFrame:
    """Append the current version of every article to a table; returns the rows added, read back from it."""
    rows = latest_article_versions(table(spark, root, "articles"))
    return jdbc.append_rows(rows, location or scratch_path(spark, "articles-copy"), "articles", properties)


def write_keyed_corpus(spark: SparkSession, root: str, keyed: bool = True, output_dir: str | None = None) -> DataFrame:
    """Write the well-formed keyed corpus as text lines and return them read back."""
    docs = keyed_corpus(spark, root)
    return write_corpus(docs, output_dir or scratch_path(spark, "keyed-corpus"), keyed=keyed)


def article_topics_rows(mixtures: DataFrame, latest: DataFrame) -> DataFrame:
    """``articleid``, ``appid`` (from the current article version, null if absent), ``theta`` comma-joined."""
    apps = latest.select("articleid", "appid")
    return mixtures.join(apps, "articleid", "left").select(
        "articleid", "appid", render_theta(F.col("theta")).alias("theta")
    )


def store_article_topics(
    spark: SparkSession, root: str, location: str | None = None, properties: dict | None = None
) -> DataFrame:
    """Append each article's stored mixture with its app to the article mixture table; returns the rows added."""
    mixtures = dedupe_by_id(read_doc_topics(table(spark, root, "doc_topic_lines")))
    rows = article_topics_rows(mixtures, latest_article_versions(table(spark, root, "articles")))
    return jdbc.append_rows(rows, location or scratch_path(spark, "art-distri"), "art_distri_on_topic", properties)


def merge_by_key(current: DataFrame, updates: DataFrame, key: str = "articleid", time_col: str = "updated_at") -> DataFrame:
    """One row per key: the update, unless the current row is strictly newer.

    Both sides are unioned and reduced with ``max_by`` on (time, source), a
    partial/final aggregate, so a merge never needs a full outer join and a
    hot key is reduced map-side.  Re-running with the same updates changes
    nothing.
    """
    cols = [c for c in updates.columns if c != key]
    tagged = current.select(key, *cols, F.lit(0).alias("_src")).unionByName(
        updates.select(key, *cols, F.lit(1).alias("_src"))
    )
    winner = F.max_by(F.struct(*cols), F.struct(time_col, "_src"))
    return tagged.groupBy(key).agg(winner.alias("_w")).select(key, *[F.col(f"_w.{c}").alias(c) for c in cols])


def scored_latest_versions(model: PipelineModel, articles: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``articleid``, ``appid``, ``theta``, ``updated_at`` of each article's current version with content."""
    latest = latest_article_versions(articles).where(F.col("content").isNotNull())
    docs = article_text(latest, dictionary, keep=["articleid", "appid", "updated_at"])
    return TM.infer_topics(model, docs).select("articleid", "appid", "theta", "updated_at")


def upsert_article_topics(
    spark: SparkSession, root: str, target: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Merge freshly scored current article versions into the mixture table ``target``, keyed by article id.

    The table is kept in versions (see ``quire.sinks.versions``), so it can be read while it is
    merged; an absent one counts as empty.  Returns the table after the merge.
    """
    model = modelling.scoring_model(spark, root, model_path)
    updates = scored_latest_versions(model, table(spark, root, "articles"), table(spark, root, "seg_dictionary"))
    target = target or scratch_path(spark, "article-topics")
    current = versions.newest(spark, target)
    if current is None:
        current = spark.createDataFrame([], updates.schema)
    return versions.publish(merge_by_key(current, updates), target)


def import_articles(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """The raw article export as a clean archive, with what is unusable set aside.

    Rows join those of earlier imports below ``location``: ``articles`` can be read by the other
    jobs, ``quarantine`` also has the ``problem``.  Repeated rows are kept once, so an import can
    be repeated or done in pieces.  Returns this import's rows.
    """
    columns = ["articleid", "appid", "content", "updated_at"]
    rows = spread(table(spark, root, "articles")).withColumn("content", unescaped(F.col("content")))
    problem = F.when(F.col("content").isNull(), "no content").when(
        ~html_to_text(F.col("content")).rlike(r"[\p{L}\p{N}]"), "no text"
    )
    imported = freeze(rows.select(*columns).distinct().withColumn("problem", problem))
    location = (location or scratch_path(spark, "import")).rstrip("/")
    parts = {"articles": imported.where("problem is null").select(*columns), "quarantine": imported.where("problem is not null")}
    for name, part in parts.items():
        earlier = versions.newest(spark, f"{location}/{name}")
        versions.publish(part if earlier is None else earlier.unionByName(part).distinct(), f"{location}/{name}")
    return imported
