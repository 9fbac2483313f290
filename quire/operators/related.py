"""Lists of nearest neighbours that are kept current as points come, change and go.

A list holds for one point its nearest others, nearest first, as structs of the exact
squared distance ``d2`` and the neighbour's ``id``.  A list of which all members are
as they were can only gain points that are new, so it is compared with these alone.
Lists that lost a member, and those of new points, are searched for among all points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators import knn


def _nearest(pairs: DataFrame, k: int) -> DataFrame:
    """``id``, ``related``: the ``k`` nearest of (``query_id``, ``id``, ``d2``) for each query."""
    ordered = F.sort_array(F.collect_list(F.struct("d2", "id")))
    return pairs.groupBy(F.col("query_id").alias("_query")).agg(F.slice(ordered, 1, k).alias("related")).select(
        F.col("_query").alias("id"), "related"
    )


def stale_lists(lists: DataFrame, steady: DataFrame) -> DataFrame:
    """``id`` of the lists (``id``, ``related``) with a member that is not among the ``steady`` ids."""
    members = lists.select(F.col("id").alias("_list"), F.explode("related.id").alias("id"))
    return members.join(steady.select("id"), "id", "left_anti").select(F.col("_list").alias("id")).distinct()


def update_lists(points: DataFrame, lists: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest others of every asking point, given the lists of an earlier state.

    ``points`` has ``id``, ``vec`` (whole numbers), ``asks`` (whether it gets a list) and
    ``fresh`` (new or changed since ``lists``).  Returns ``id``, ``related``.
    """
    steady = points.where(~F.col("fresh"))
    current = lists.join(steady.where("asks").select("id"), "id", "left_semi")
    kept = current.join(stale_lists(current, steady), "id", "left_anti")
    queries = points.where("asks").join(kept.select("id", "related"), "id", "left")
    as_query = lambda rows: rows.select(F.col("id").alias("query_id"), F.col("vec").alias("qvec"))
    searched = knn.knn_join(points.select("id", "vec"), as_query(queries.where("related is null")), k, exclude_self=True)
    entering = knn.knn_join(
        points.where("fresh").select("id", "vec"), as_query(queries.where("related is not null")), k, exclude_self=True
    )
    known = kept.select(F.col("id").alias("query_id"), F.inline("related"))
    columns = ["query_id", "id", "d2"]
    found = searched.select(*columns).unionByName(entering.select(*columns)).unionByName(known.select(*columns))
    return _nearest(found, k)
