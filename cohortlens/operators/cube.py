"""Cohort numbering, the path cube and parent shares.

The cube counts users (``n``) and successes (``t``) per segment, cohort, path
and key.  Rows are first aggregated to the finest grain over every dimension
the catalogue uses (map-side partial aggregation collapses hot keys before
the shuffle), then each finest cell gets the keys of all paths of its lesson
type and is re-aggregated per path key.  A key is the row's values of the path's dims, in order; a row with
a null in any of them does not count for that path (but does for shorter
paths and for the cohort total).
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cohortlens.functions.metrics import path_parent
from cohortlens.operators.catalogue import LINKED_PATHS_SQL, ROOT_PATH_ID, catalogue_dims
from cohortlens.operators.prepare import PREPARED_ROWS_SQL
from cohortlens.sources.tables import COHORT, SEGMENT
from cohortlens.stages import StageWriter, gather

CELL_KEY = (*SEGMENT, COHORT, "path_id", "key")


def empty_key():
    """The key of root cells: an empty array of text."""
    return F.array().cast("array<string>")


def cohort_numbering(rows: DataFrame) -> DataFrame:
    """Distinct cohorts per segment with their rank (1 = oldest, by text), the
    number of cohorts and the newest cohort's day."""
    distinct = rows.select(*SEGMENT, COHORT).distinct()
    seg = Window.partitionBy(*SEGMENT)
    return (
        distinct.withColumn("cohort_ord", F.dense_rank().over(seg.orderBy(COHORT)).cast("int"))
        .withColumn("n_cohorts", F.count(F.lit(1)).over(seg).cast("int"))
        .withColumn("current_dayno", F.max(COHORT).over(seg))
    )


def cohort_order(rows: DataFrame) -> DataFrame:
    return cohort_numbering(rows).select(*SEGMENT, COHORT, "cohort_ord", "n_cohorts")


def finest_cells(prepared: DataFrame, dims: list[str], success: str = "is_transfer") -> DataFrame:
    """Users and successes at the finest grain over all catalogue dims."""
    return prepared.groupBy(*SEGMENT, COHORT, *dims).agg(
        F.count(F.lit(1)).alias("n"), F.sum(success).alias("t")
    )


def cohort_totals_cells(fine: DataFrame) -> DataFrame:
    """Root cells: every row of a segment and cohort, nulls included."""
    return fine.groupBy(*SEGMENT, COHORT).agg(F.sum("n").alias("n"), F.sum("t").alias("t")).select(
        *SEGMENT,
        COHORT,
        F.lit(ROOT_PATH_ID).cast("long").alias("path_id"),
        F.lit(0).alias("lvl"),
        empty_key().alias("key"),
        "n",
        "t",
    )


CELLS_TYPE = "array<struct<path_id:bigint,lvl:int,key:array<string>>>"


def _path_key(path: Row) -> Column:
    """A finest-grain cell's place on a catalogue path; the key is null where a dim is."""
    dims = [f"`{d}`" for d in path["dims"]]
    complete, values = " AND ".join(f"{d} IS NOT NULL" for d in dims), ", ".join(f"CAST({d} AS STRING)" for d in dims)
    return F.expr(f"named_struct('path_id', {path['path_id']}L, 'lvl', {path['lvl']}, 'key', IF({complete}, array({values}), NULL))")


def keyed_cells(fine: DataFrame, paths: DataFrame, with_root: bool = False) -> DataFrame:
    """Each finest-grain cell once for every path of its lesson type that it has a key for, not yet summed.

    The catalogue (configuration, read to the driver) becomes one array of
    keys for each lesson type, whose elements are plain column references.
    ``with_root`` adds the cell to the cohort total, whatever is null in it.
    """
    root = F.struct(F.lit(ROOT_PATH_ID).cast("long").alias("path_id"), F.lit(0).alias("lvl"), empty_key().alias("key"))
    by_type: dict[str, list] = {}
    for p in paths.select("lesson_type", "path_id", "lvl", "dims").collect():
        by_type.setdefault(p["lesson_type"], [root] if with_root else []).append(_path_key(p))
    cells = F.lit(None).cast(CELLS_TYPE)
    for kind, keys in by_type.items():
        cells = F.when(F.col("lesson_type") == kind, F.array(*keys)).otherwise(cells)
    measures = [c for c in fine.columns if c not in (*SEGMENT, COHORT, *catalogue_dims(paths))]
    keyed = fine.select(*SEGMENT, COHORT, *measures, F.explode(cells).alias("cell"))
    return keyed.select(*SEGMENT, COHORT, "cell.*", *measures).where(F.col("key").isNotNull())


def merged(members: DataFrame, dims: list[str], paths: list[Row]) -> DataFrame:
    """Members with equal values in the dims that ``paths`` use as one, without the other ``dims``."""
    unused = set(dims) - {d for p in paths for d in p["dims"]}
    return members.groupBy(*[c for c in members.columns if c not in {"n", "t"} | unused]).agg(F.sum("n").alias("n"), F.sum("t").alias("t"))


def cells_below(members: DataFrame, paths: list[Row], level: int | None = None) -> DataFrame:
    """Each member of a cell once for every path below the cell's that it has a key for, not yet summed.

    ``members`` are rows or groups of rows with the ``path_id`` of the cell they
    belong to; they keep their dims, so that the cells found can be split again.
    ``paths`` are the linked catalogue paths that may be entered, of one level or
    of several that follow each other; ``level`` asks for the cells of one alone.
    """
    parents = {p["path_id"]: p["parent_path_id"] for p in paths}
    below: dict[tuple, list] = {}
    for p in paths:
        if level not in (None, p["lvl"]):
            continue
        top = p["parent_path_id"]
        while top in parents:
            top = parents[top]
        below.setdefault((p["lesson_type"], top), []).append(_path_key(p))
    cells = F.lit(None).cast(CELLS_TYPE)
    for (kind, top), keys in below.items():
        cells = F.when((F.col("lesson_type") == kind) & (F.col("path_id") == top), F.array(*keys)).otherwise(cells)
    kept = [c for c in members.columns if c != "path_id"]
    return members.select(*kept, F.explode(cells).alias("cell")).select(*kept, "cell.*").where(F.col("key").isNotNull())


def gathered_cells(fine: DataFrame, paths: DataFrame, within: tuple[str, ...] = (*SEGMENT, COHORT)) -> DataFrame:
    """Finest-grain cells with similar ones in one task, ready to be given their keys.

    Similar cells share most of their keys.  A task that has them together holds
    fewer keys at a time and sums them almost fully before the shuffle.  Each cell
    gets a key for every path of its lesson type, so tasks are cut by these.
    ``within`` names what the keys are counted by, cohorts or whole segments.
    """
    listed = paths.select("lesson_type", "dims").collect()  # configuration
    copies = max(Counter(p["lesson_type"] for p in listed).values(), default=1)
    most_used = Counter(d for p in listed for d in p["dims"]).most_common()
    return gather(fine, *within, *[d for d, _ in most_used], copies=copies)


def path_cells(fine: DataFrame, paths: DataFrame) -> DataFrame:
    """Cube cells of every catalogue path from finest-grain cells."""
    return keyed_cells(fine, paths).groupBy(*SEGMENT, COHORT, "path_id", "lvl", "key").agg(
        F.sum("n").alias("n"), F.sum("t").alias("t"))


def path_cube(prepared: DataFrame, paths: DataFrame, success: str = "is_transfer", dims=None,
              stages: StageWriter | None = None) -> DataFrame:
    """Cube cells of every path (no root rows)."""
    dims = dims or catalogue_dims(paths)
    stages = stages or StageWriter(prepared.sparkSession)
    fine = stages.cut(finest_cells(prepared, dims, success), "fine")
    return path_cells(gathered_cells(fine, paths), paths)


def cube_with_totals(prepared: DataFrame, paths: DataFrame, success: str = "is_transfer", dims=None,
                     stages: StageWriter | None = None) -> DataFrame:
    """Cube cells plus the root cell of every segment and cohort."""
    dims = dims or catalogue_dims(paths)
    stages = stages or StageWriter(prepared.sparkSession)
    fine = stages.cut(finest_cells(prepared, dims, success), "fine")
    return path_cells(gathered_cells(fine, paths), paths).unionByName(cohort_totals_cells(fine))


def cell_shares(cells: DataFrame, links: DataFrame) -> DataFrame:
    """Each cell beside its parent cell's counts and its shares of them.

    The parent of a first-level cell is the cohort total; otherwise it is the
    cell of the parent path whose key is this key without its last value.
    Parent counts come from the parent cell itself, never from summing its
    children, because children drop rows with nulls.  Root cells are kept
    with themselves as parent.
    """
    parent_of = links.select("path_id", "parent_path_id")
    children = (
        cells.where(F.col("path_id") != ROOT_PATH_ID)
        .join(parent_of, "path_id")
        .withColumn("pkey", path_parent(F.col("key")))
    )
    # Most cells lie on paths that no other path continues; they are nobody's parent.
    parents = cells.join(parent_of.select(F.col("parent_path_id").alias("path_id")), "path_id", "left_semi").select(
        *SEGMENT,
        COHORT,
        F.col("path_id").alias("parent_path_id"),
        F.col("key").alias("pkey"),
        F.col("n").alias("parent_n"),
        F.col("t").alias("parent_t"),
    )
    joined = children.join(parents, [*SEGMENT, COHORT, "parent_path_id", "pkey"], "inner")
    roots = cells.where(F.col("path_id") == ROOT_PATH_ID).select(
        *cells.columns,
        F.lit(None).cast("long").alias("parent_path_id"),
        empty_key().alias("pkey"),
        F.col("n").alias("parent_n"),
        F.col("t").alias("parent_t"),
    )
    both = joined.select(*roots.columns).unionByName(roots)
    return both.withColumn(
        "n_share", F.col("n") / F.greatest(F.col("parent_n"), F.lit(1))
    ).withColumn("t_share", F.col("t") / F.greatest(F.col("parent_t"), F.lit(1)))


def cube_null_keys(prepared: DataFrame, paths: DataFrame) -> DataFrame:
    """Rows of each segment and cohort that a path loses to null dim values.

    The rows are read once, with one sum for each path of the catalogue side by side.
    """
    by_type: dict[str, list] = {}
    sums = [F.count(F.lit(1)).alias("rows_total")]
    for p in paths.select("lesson_type", "path_id", "dims").collect():
        name = f"dropped_{p['path_id']}"
        lacking = reduce(or_, [F.col(d).isNull() for d in p["dims"]])
        sums.append(F.count(F.when((F.col("lesson_type") == p["lesson_type"]) & lacking, 1)).alias(name))
        by_type.setdefault(p["lesson_type"], []).append(
            F.struct(F.lit(p["path_id"]).cast("long").alias("path_id"), F.col(name).alias("rows_dropped")))
    found = F.lit(None).cast("array<struct<path_id:bigint,rows_dropped:bigint>>")
    for kind, each in by_type.items():
        found = F.when(F.col("lesson_type") == kind, F.array(*each)).otherwise(found)
    summed = prepared.groupBy(*SEGMENT, COHORT).agg(*sums)
    return summed.select(*SEGMENT, COHORT, "rows_total", F.inline(found)).select(*SEGMENT, COHORT, "path_id", "rows_total", "rows_dropped")


def parent_child_pairs(cells: DataFrame) -> DataFrame:
    """Distinct (parent key, key) pairs per path over all cohorts."""
    return (
        cells.where(F.col("path_id") != ROOT_PATH_ID)
        .select(*SEGMENT, "path_id", path_parent(F.col("key")).alias("parent_key"), "key")
        .distinct()
    )


# Reference SQL (DuckDB).  CTEs shared by the cube, history and evaluation
# statements: cleaned rows, linked paths, keyed rows, cells, cohort totals
# and cells with their parent counts (root cells included, their own parent).
def _key_case(var: str, dims=("buy_camp_money", "channel_level_1", "channel_level_2", "channel_level_3",
                              "channel_level_4", "teacher_priority", "teacher_location",
                              "father_depart_id", "depart_id")) -> str:
    whens = " ".join(f"WHEN '{d}' THEN r.{d}" for d in dims)
    return f"CASE {var} {whens} END"


def _cube_ctes() -> str:
    return f"""
prepared AS ({PREPARED_ROWS_SQL}),
paths AS ({LINKED_PATHS_SQL}),
keyed AS (
  SELECT r.school_subject, r.lesson_type, r.start_dayno, r.is_transfer, c.path_id, c.lvl,
         c.parent_path_id, list_transform(c.dims, lambda d: {_key_case('d')}) AS key
  FROM prepared r JOIN paths c ON c.lesson_type = r.lesson_type),
cells AS (
  SELECT school_subject, lesson_type, start_dayno, path_id, lvl, parent_path_id, key,
         count(*) AS n, sum(is_transfer) AS t
  FROM keyed WHERE len(list_filter(key, lambda x: x IS NULL)) = 0
  GROUP BY ALL),
roots AS (
  SELECT school_subject, lesson_type, start_dayno, count(*) AS n, sum(is_transfer) AS t
  FROM prepared WHERE lesson_type IN (SELECT lesson_type FROM attribution_paths)
  GROUP BY ALL),
shares AS (
  SELECT c.school_subject, c.lesson_type, c.start_dayno, c.path_id, c.lvl, c.parent_path_id, c.key,
         c.key[1:len(c.key) - 1] AS pkey, c.n, c.t,
         coalesce(p.n, r.n) AS parent_n, coalesce(p.t, r.t) AS parent_t
  FROM cells c
  LEFT JOIN cells p ON p.school_subject = c.school_subject AND p.lesson_type = c.lesson_type
        AND p.start_dayno = c.start_dayno AND p.path_id = c.parent_path_id AND p.key = c.key[1:len(c.key) - 1]
  LEFT JOIN roots r ON c.lvl = 1 AND r.school_subject = c.school_subject
        AND r.lesson_type = c.lesson_type AND r.start_dayno = c.start_dayno),
all_shares AS (
  SELECT school_subject, lesson_type, start_dayno, path_id, lvl, parent_path_id, key, pkey, n, t, parent_n, parent_t
  FROM shares
  UNION ALL
  SELECT school_subject, lesson_type, start_dayno, 0, 0, NULL, []::VARCHAR[], []::VARCHAR[], n, t, n, t
  FROM roots)"""


CUBE_CTES_SQL = _cube_ctes()

PATH_CUBE_SQL = f"""
WITH {CUBE_CTES_SQL}
SELECT school_subject, lesson_type, start_dayno, path_id, lvl, key, n, t FROM cells
"""

CELL_SHARES_SQL = f"""
WITH {CUBE_CTES_SQL}
SELECT school_subject, lesson_type, start_dayno, path_id, key, n, t, parent_n, parent_t,
       n / greatest(parent_n, 1) AS n_share, t / greatest(parent_t, 1) AS t_share
FROM shares
"""

PARENT_CHILD_PAIRS_SQL = f"""
WITH {CUBE_CTES_SQL}
SELECT DISTINCT school_subject, lesson_type, path_id, key[1:len(key) - 1] AS parent_key, key FROM cells
"""

CUBE_NULL_KEYS_SQL = f"""
WITH {CUBE_CTES_SQL}
SELECT school_subject, lesson_type, start_dayno, path_id, count(*) AS rows_total,
       sum(CASE WHEN len(list_filter(key, lambda x: x IS NULL)) > 0 THEN 1 ELSE 0 END) AS rows_dropped
FROM keyed GROUP BY ALL
"""

COHORT_ORDER_SQL = """
SELECT school_subject, lesson_type, start_dayno,
       CAST(dense_rank() OVER (PARTITION BY school_subject, lesson_type ORDER BY start_dayno) AS INTEGER) AS cohort_ord,
       CAST(count(*) OVER (PARTITION BY school_subject, lesson_type) AS INTEGER) AS n_cohorts
FROM (SELECT DISTINCT school_subject, lesson_type, start_dayno FROM camp_enrolments
      WHERE ftime = (SELECT max(ftime) FROM camp_enrolments))
"""
