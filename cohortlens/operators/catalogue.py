"""The dimension-path catalogue: validation and parent links.

A path is an ordered list of dimension columns for one lesson type.  Every
proper prefix of a path must itself be a path of the same lesson type, so
that each cell of a path has a parent cell one level up.  A path listed twice
(same dims under two ids) is computed for both ids but searched once, under
its smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.metrics import path_parent

# path_id of the root pseudo-path: the cohort total, with an empty key.
ROOT_PATH_ID = 0


def _first_ids(paths: DataFrame) -> DataFrame:
    return paths.groupBy("lesson_type", "dims").agg(F.min("path_id").alias("first_path_id"))


def path_catalogue_check(paths: DataFrame) -> DataFrame:
    """One row per catalogue row: has_parent, lvl_ok and first_path_id."""
    first = _first_ids(paths)
    parents = paths.select(
            F.col("lesson_type").alias("_pt"), F.col("dims").alias("_pd")
        ).distinct()
    p = paths.alias("p")
    with_first = p.join(first, ["lesson_type", "dims"], "left")
    linked = with_first.join(
        parents,
        (F.col("lesson_type") == F.col("_pt")) & (path_parent(F.col("dims")) == F.col("_pd")),
        "left",
    )
    return linked.select(
        "path_id",
        "lesson_type",
        ((F.col("lvl") == 1) | F.col("_pd").isNotNull()).alias("has_parent"),
        (F.col("lvl") == F.size("dims")).alias("lvl_ok"),
        "first_path_id",
    )


def validate_catalogue(paths: DataFrame) -> None:
    """Reject a catalogue in which a path lacks its parent or has a wrong lvl."""
    bad = path_catalogue_check(paths).where(~F.col("has_parent") | ~F.col("lvl_ok"))
    sample = [r.path_id for r in bad.limit(5).collect()]
    if sample:
        raise ValueError(f"path catalogue is not prefix-closed or has a wrong lvl: path_id {sample}")


def path_links(paths: DataFrame) -> DataFrame:
    """Catalogue rows with ``first_path_id``, ``is_first`` and the canonical id
    of the parent path (``ROOT_PATH_ID`` for first-level paths)."""
    first = _first_ids(paths)
    parent_ids = first.select(
        F.col("lesson_type").alias("_pt"),
        F.col("dims").alias("_pd"),
        F.col("first_path_id").alias("_parent_id"),
    )
    linked = paths.join(first, ["lesson_type", "dims"], "left").join(
        parent_ids,
        (F.col("lesson_type") == F.col("_pt")) & (path_parent(F.col("dims")) == F.col("_pd")),
        "left",
    )
    return linked.select(
        "path_id",
        "lesson_type",
        F.col("lvl").cast("int").alias("lvl"),
        "dims",
        "first_path_id",
        (F.col("path_id") == F.col("first_path_id")).alias("is_first"),
        F.when(F.col("lvl") == 1, F.lit(ROOT_PATH_ID).cast("long"))
        .otherwise(F.col("_parent_id"))
        .alias("parent_path_id"),
    )


def catalogue_dims(paths: DataFrame) -> list[str]:
    """Distinct dimension column names used by the catalogue.

    The list is bounded by the width of the enrolment table, so bringing it to
    the driver to build the projection is safe.
    """
    rows = paths.select(F.explode("dims").alias("d")).distinct().collect()
    return sorted(r.d for r in rows)


# Reference SQL (DuckDB).  Catalogue rows with their canonical id, whether the
# path is the first of its dims, and the canonical id of the parent path.
LINKED_PATHS_SQL = """
SELECT p.path_id, p.lesson_type, p.lvl, p.dims,
       (SELECT min(q.path_id) FROM attribution_paths q
         WHERE q.lesson_type = p.lesson_type AND q.dims = p.dims) AS first_path_id,
       CASE WHEN p.lvl = 1 THEN 0 ELSE
         (SELECT min(q.path_id) FROM attribution_paths q
           WHERE q.lesson_type = p.lesson_type AND q.dims = p.dims[1:len(p.dims) - 1]) END AS parent_path_id
FROM attribution_paths p
"""

PATH_CATALOGUE_CHECK_SQL = f"""
SELECT l.path_id, l.lesson_type,
       (l.lvl = 1 OR l.parent_path_id IS NOT NULL) AS has_parent,
       (l.lvl = len(l.dims)) AS lvl_ok,
       l.first_path_id
FROM ({LINKED_PATHS_SQL}) l
"""
