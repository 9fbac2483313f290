"""Nearest-neighbour jobs: stored topic mixtures of the archive and raw embeddings.

Vectors are quantised to five decimal places (``trunc(x * 100000)``) so
squared distances are exact integers; ``distance`` is ``sqrt(d2) / 100000``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.vectors import QUANT_SCALE, quantize, z_value
from quire.operators import knn, zorder
from quire.operators.mixtures import dedupe_by_id, has_weight, topic_keywords
from quire.runtime import collect_bounded, scratch_path
from quire.sinks.files import write_parquet
from quire.sources.catalog import table
from quire.sources.text import read_doc_topics

MIXTURE_LENGTH = 20
Z_BITS = 18
N_SHIFTS = 10
SHIFT_SEED = 42
NEIGHBOURS = 5
ZORDER_LEN = 5


def distance_col(d2="d2"):
    return (F.sqrt(F.col(d2).cast("double")) / F.lit(float(QUANT_SCALE))).alias("distance")


# ---------------------------------------------------------------- archive mixtures


def archive_mixtures(spark: SparkSession, root: str) -> DataFrame:
    """Last written mixture of every article: ``articleid``, ``theta``."""
    return dedupe_by_id(read_doc_topics(table(spark, root, "doc_topic_lines")))


def usable_mixtures(spark: SparkSession, root: str) -> DataFrame:
    """Archive mixtures of the model's length, as points ``id``, ``vec`` (quantised) with ``theta``."""
    mixtures = archive_mixtures(spark, root).where(F.size("theta") == MIXTURE_LENGTH)
    return mixtures.select(F.col("articleid").alias("id"), quantize(F.col("theta")).alias("vec"), "theta")


def related_articles(spark: SparkSession, root: str, k: int = NEIGHBOURS) -> DataFrame:
    """Exact ``k`` most related other articles of every article with a positive weight."""
    points = usable_mixtures(spark, root)
    queries = points.where(has_weight(F.col("theta"))).select(
        F.col("id").alias("query_id"), F.col("vec").alias("qvec")
    )
    found = knn.knn_join(points, queries, k=k, exclude_self=True)
    return found.select(F.col("query_id").alias("articleid"), "rank", F.col("id").alias("related_id"), distance_col())


def approx_related_articles(spark: SparkSession, root: str, k: int = NEIGHBOURS, seed: int = SHIFT_SEED) -> DataFrame:
    """Approximate ``k`` most related other articles via shifted Z-order neighbourhoods."""
    points = usable_mixtures(spark, root)
    offsets = zorder.make_shifts(N_SHIFTS, MIXTURE_LENGTH, seed)
    found = zorder.approx_knn(
        points.select("id", "vec"),
        points.select("id", F.col("vec").alias("ivec")),
        offsets,
        k=k,
        length=ZORDER_LEN,
        bits=Z_BITS,
        exclude_self=True,
    )
    queries = points.where(has_weight(F.col("theta"))).select(F.col("id").alias("query_id"))
    return found.join(queries, "query_id", "left_semi").select(
        F.col("query_id").alias("articleid"), "rank", F.col("id").alias("related_id"), distance_col()
    )


def build_z_order_index(
    spark: SparkSession, root: str, seed: int = SHIFT_SEED, output_dir: str | None = None
) -> DataFrame:
    """Shifted Z-order keys of the archive, stored partitioned by shift with the shift vectors.

    Returns ``shift``, ``position``, ``articleid``, ``z``.
    """
    points = usable_mixtures(spark, root)
    offsets = zorder.make_shifts(N_SHIFTS, MIXTURE_LENGTH, seed)
    keys = zorder.keys_for_shifts(points.select("id", F.col("vec").alias("ivec")), offsets, Z_BITS)
    index = zorder.z_positions(keys).select(
        "shift", F.col("pos").alias("position"), F.col("id").alias("articleid"), "z"
    )
    target = (output_dir or scratch_path(spark, "zorder-index")).rstrip("/")
    zorder.shifts_table(spark, offsets).write.mode("errorifexists").parquet(f"{target}/shifts")
    return write_parquet(index, f"{target}/keys", partition_by=["shift"]).select(
        F.col("shift").cast("int"), "position", "articleid", "z"
    )


def archive_recommendations(
    spark: SparkSession, root: str, output_dir: str | None = None
) -> DataFrame:
    """Every article's related ids and topic keywords, ``n1,...,n5:words`` and ``{id:n1,...}``.

    The rows are also written to a recommendation table.
    """
    related = related_articles(spark, root)
    lists = related.groupBy("articleid").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "related_id"))), lambda s: s["related_id"].cast("string")),
            ",",
        ).alias("neighbours")
    )
    keywords = topic_keywords(archive_mixtures(spark, root), table(spark, root, "topics_5word"))
    out = lists.join(keywords, "articleid", "left").select(
        "articleid",
        "neighbours",
        F.coalesce("keywords", F.lit("")).alias("keywords"),
    ).select(
        "articleid",
        "neighbours",
        "keywords",
        F.concat("neighbours", F.lit(":"), "keywords").alias("result"),
        F.concat(F.lit("{"), F.col("articleid").cast("string"), F.lit(":"), "neighbours", F.lit("}")).alias(
            "recommend_article"
        ),
    )
    target = output_dir or scratch_path(spark, "recommendations")
    return write_parquet(out, target)


# ---------------------------------------------------------------- embeddings


def embeddings(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "embeddings")


def valid_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings with no null component and the most common length: ``vec_id``, ``embedding``."""
    rows = embeddings(spark, root).where(
        F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull())
    )
    common = collect_bounded(
        rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1),
        1,
        "common length",
    )
    if not common:
        return rows.select("vec_id", "embedding")
    return rows.where(F.size("embedding") == common[0].n).select("vec_id", "embedding")


def quantized_embeddings(spark: SparkSession, root: str) -> DataFrame:
    return embeddings(spark, root).select("vec_id", quantize(F.col("embedding")).alias("q"))


def embedding_points(spark: SparkSession, root: str) -> DataFrame:
    rows = valid_embeddings(spark, root)
    return rows.select(
        F.col("vec_id").alias("id"),
        quantize(F.col("embedding")).alias("vec"),
        quantize(F.col("embedding"), offset=1.0).alias("ivec"),
    )


def exact_embedding_knn(spark: SparkSession, root: str, k: int = NEIGHBOURS) -> DataFrame:
    points = embedding_points(spark, root)
    queries = points.select(F.col("id").alias("query_id"), F.col("vec").alias("qvec"))
    found = knn.knn_join(points, queries, k=k, exclude_self=False)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), distance_col())


def embedding_z_values(spark: SparkSession, root: str) -> DataFrame:
    rows = embeddings(spark, root)
    ints = quantize(F.col("embedding"), offset=1.0)
    return rows.select("vec_id", F.when(F.col("embedding").isNotNull(), z_value(ints, Z_BITS)).alias("z"))


def _zero_shift_positions(spark: SparkSession, root: str) -> DataFrame:
    keys = embedding_z_values(spark, root).where(F.col("z").isNotNull()).select(
        F.lit(0).alias("shift"), F.col("vec_id").alias("id"), "z"
    )
    return zorder.z_positions(keys)


def embedding_z_order(spark: SparkSession, root: str) -> DataFrame:
    return _zero_shift_positions(spark, root).select(
        F.col("pos").alias("position"), F.col("id").alias("vec_id"), "z"
    )


def embedding_z_candidates(spark: SparkSession, root: str, length: int = ZORDER_LEN, strict: bool = False) -> DataFrame:
    cands = zorder.z_candidates(_zero_shift_positions(spark, root), length, strict)
    return cands.select("query_id", "candidate_id", "side")


def approx_embedding_knn(spark: SparkSession, root: str, k: int = NEIGHBOURS, seed: int = SHIFT_SEED) -> DataFrame:
    points = embedding_points(spark, root)
    dim = len(collect_bounded(points.select("vec").limit(1), 1, "dimension")[0].vec)
    offsets = zorder.make_shifts(N_SHIFTS, dim, seed)
    found = zorder.approx_knn(
        points.select("id", "vec"), points.select("id", "ivec"), offsets, k=k, length=ZORDER_LEN, bits=Z_BITS
    )
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), distance_col())


def embedding_knn_recall(spark: SparkSession, root: str, k: int = NEIGHBOURS) -> DataFrame:
    """Share of exact (query, neighbour) pairs that the approximate search also returns."""
    exact = exact_embedding_knn(spark, root, k).select("query_id", "vec_id")
    approx = approx_embedding_knn(spark, root, k).select("query_id", "vec_id", F.lit(1).alias("_hit"))
    joined = exact.join(approx, ["query_id", "vec_id"], "left")
    return joined.agg(
        F.count_distinct("query_id").alias("n_queries"),
        F.lit(k).cast("int").alias("k"),
        (F.count("_hit") / F.count(F.lit(1))).cast("double").alias("recall"),
    )
