"""History windows and roll-ups.

A window of size N holds the N cohorts just before the newest one of a
segment ('end' mode), or N cohorts counted forward from a chosen start cohort
('start' mode).  Window membership is a small table (segment, n_hist, cohort)
of at most segments x 36 rows; joining cube cells with it and summing gives
every window's history in one aggregation.

The weekly report needs only keys that the newest cohort has.  For these the
cohorts stay side by side in one row per key, and the windows are running sums
over them (``newest_cells`` and ``newest_with_history``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.metrics import change_rate, direction, path_parent, pct2, safe_div
from cohortlens.operators.catalogue import ROOT_PATH_ID
from cohortlens.operators.cube import CUBE_CTES_SQL
from cohortlens.sources.tables import COHORT, SEGMENT

HISTORY_MODES = ("end", "start")


def check_history_mode(mode: str) -> None:
    if mode not in HISTORY_MODES:
        raise ValueError(f"unknown history mode {mode!r}; expected one of {HISTORY_MODES}")


def history_steps(numbering: DataFrame, max_windows: int = 8, mode: str = "end",
                  start_day: str | None = None) -> DataFrame:
    """History cohorts of each segment with the windows that hold them, ``first_n`` to ``last_n``.

    ``numbering`` is the output of ``cohort_numbering``.  For a segment with k
    cohorts, N runs from 1 to min(k-1, max_windows).  In 'end' mode window N
    holds ranks k-N..k-1; in 'start' mode it holds ranks s..s+N-1 that exist,
    s being the rank of ``start_day`` (segments without that cohort have no
    windows).
    """
    check_history_mode(mode)
    k = F.col("n_cohorts")
    if mode == "end":
        rows, first_n = numbering, k - F.col("cohort_ord")
    else:
        if start_day is None:
            raise ValueError("history mode 'start' needs a start day")
        starts = numbering.where(F.col(COHORT) == F.lit(start_day)).select(
            *SEGMENT, F.col("cohort_ord").alias("_s")
        )
        rows, first_n = numbering.join(starts, list(SEGMENT)), F.col("cohort_ord") - F.col("_s") + 1
    steps = rows.withColumn("first_n", first_n).withColumn("last_n", F.least(k - 1, F.lit(max_windows)))
    return steps.where("first_n BETWEEN 1 AND last_n").select(*SEGMENT, COHORT, "current_dayno", "first_n", "last_n")


def window_membership(numbering: DataFrame, max_windows: int = 8, mode: str = "end",
                      start_day: str | None = None) -> DataFrame:
    """History cohorts of every window size, per segment (see ``history_steps``)."""
    return (
        history_steps(numbering, max_windows, mode, start_day)
        .select(*SEGMENT, COHORT, "current_dayno", F.explode(F.sequence("first_n", "last_n")).alias("n_hist"))
        .select(*SEGMENT, F.col("n_hist").cast("int").alias("n_hist"), "current_dayno", COHORT)
    )


def history_rollup(shares: DataFrame, membership: DataFrame) -> DataFrame:
    """Per window, sums of each key's users and successes and of its parent's.

    Parent sums run only over the cohorts in which the key itself occurs,
    because the parent counts travel on the key's own rows.  Root rows carry
    the window totals with hpn = hn and hpt = ht.
    """
    member = membership.select(*SEGMENT, "n_hist", COHORT)
    return (
        shares.join(member, [*SEGMENT, COHORT])
        .groupBy(*SEGMENT, "n_hist", "path_id", "lvl", "key")
        .agg(
            F.sum("n").alias("hn"),
            F.sum("t").alias("ht"),
            F.sum("parent_n").alias("hpn"),
            F.sum("parent_t").alias("hpt"),
        )
    )


def placed(cells: DataFrame, steps: DataFrame) -> DataFrame:
    """The cells of the newest cohorts and of those that some window holds, with ``first_n``, the first window
    that holds theirs, and their segment's ``current_dayno`` and number of ``windows``."""
    windows = steps.groupBy(*SEGMENT).agg(F.max("current_dayno").alias("current_dayno"), F.max("last_n").alias("windows"))
    return (
        cells.join(windows, list(SEGMENT))
        .join(steps.select(*SEGMENT, COHORT, "first_n"), [*SEGMENT, COHORT], "left")
        .where(F.col("first_n").isNotNull() | (F.col(COHORT) == F.col("current_dayno")))
    )


def side_by_side(keyed: DataFrame, max_windows: int = 8) -> DataFrame:
    """One row for each key, with its counts in the newest cohort and in every one that some window holds.

    ``keyed`` are keyed cells, root included, after ``placed``.  ``users`` and
    ``successes`` are arrays: first the newest cohort, then the one that windows
    1 and up hold, the one that 2 and up hold, and so on; null where a cohort
    lacks the key.
    """
    places = [F.col(COHORT) == F.col("current_dayno"), *[F.col("first_n") == i for i in range(1, max_windows + 1)]]
    sums = {f"{c}{i}": F.sum(F.when(here, F.col(c))) for i, here in enumerate(places) for c in ("n", "t")}
    summed = keyed.groupBy(*SEGMENT, "current_dayno", "windows", "path_id", "lvl", "key").agg(
        *[total.alias(name) for name, total in sums.items()])
    counts = lambda c: F.array(*[F.col(f"{c}{i}") for i in range(len(places))])
    return summed.select(
        *SEGMENT, F.col("current_dayno").alias(COHORT), "windows", "path_id", "lvl", "key",
        counts("n").alias("users"), counts("t").alias("successes"))


def newest_cells(keyed: DataFrame, max_windows: int = 8) -> DataFrame:
    """The rows of ``side_by_side`` whose key the newest cohort has."""
    return side_by_side(keyed, max_windows).where(F.col("users")[0].isNotNull())


def _in_window(counts: str, number: str) -> str:
    """SQL for the sum over the history cohorts of window ``n``."""
    zero = f"CAST(0 AS {number})"
    return f"aggregate(slice({counts}, 2, n), {zero}, (total, c) -> total + coalesce(c, {zero}))"


def newest_with_history(cells: DataFrame, links: DataFrame, max_windows: int = 8, above: DataFrame | None = None) -> DataFrame:
    """Newest-cohort cells beside their history sums, one row for each window.

    ``cells`` is the output of ``newest_cells``.  ``hn, ht`` are the key's own
    users and successes, ``hpn, hpt`` its parent's over the cohorts in which the
    key occurs, and ``phn, pht`` its parent's over the whole window.  Keys
    without history get zeros; keys seen only in history produce no row.  Root
    rows are their own parent.  ``above`` holds the parents' cells that
    ``cells`` lacks.
    """
    parents = (cells if above is None else cells.unionByName(above)).select(
        *SEGMENT, F.col("path_id").alias("parent_path_id"), F.col("key").alias("pkey"),
        F.col("users").alias("parent_users"), F.col("successes").alias("parent_successes"))
    own = cells.join(links.select("path_id", "parent_path_id"), "path_id", "left").withColumn("pkey", path_parent(F.col("key")))
    both = own.join(parents, [*SEGMENT, "parent_path_id", "pkey"], "left").withColumns({
        "parent_users": F.coalesce("parent_users", "users"), "parent_successes": F.coalesce("parent_successes", "successes")})
    # The parent's counts in the cohorts that have the key.
    with_key = {f"{c}_with_key": F.expr(f"zip_with({c}, users, (p, own) -> IF(own IS NULL, NULL, p))") for c in ("parent_users", "parent_successes")}
    sums = {"hn": "users", "ht": "successes", "hpn": "parent_users_with_key", "hpt": "parent_successes_with_key",
            "phn": "parent_users", "pht": "parent_successes"}
    number = {c: cells.schema[c].dataType.elementType.simpleString() for c in ("users", "successes")}
    fields = ", ".join(f"'{name}', {_in_window(c, number['users' if 'users' in c else 'successes'])}" for name, c in sums.items())
    windows = F.expr(f"transform(sequence(1, least(CAST(windows AS INT), {max_windows})), n -> named_struct('n_hist', n, {fields}))")
    counts = {"n": F.col("users")[0], "t": F.col("successes")[0], "parent_n": F.col("parent_users")[0], "parent_t": F.col("parent_successes")[0]}
    share = lambda c: F.col(c) / F.greatest(F.col(f"parent_{c}"), F.lit(1))
    return (
        both.withColumns(with_key | counts).withColumns({"n_share": share("n"), "t_share": share("t")})
        .select(*SEGMENT, COHORT, "path_id", "lvl", "key", "parent_path_id", "pkey", *counts, "n_share", "t_share",
                F.inline(windows))
    )


def headline(current: DataFrame) -> DataFrame:
    """Per segment and window: newest cohort rate, history rate, change, direction.

    ``current`` is the output of ``newest_with_history``; the root rows carry
    the cohort total and the window totals.
    """
    root = current.where(F.col("path_id") == ROOT_PATH_ID)
    a_rate = safe_div(F.col("t"), F.col("n")).cast("double")
    f_rate = safe_div(F.col("ht"), F.col("hn")).cast("double")
    out = root.select(
        *SEGMENT,
        "n_hist",
        F.col(COHORT).alias("current_dayno"),
        a_rate.alias("a_rate"),
        f_rate.alias("f_rate"),
    )
    out = out.withColumn("change_rate", change_rate(F.col("a_rate"), F.col("f_rate")))
    return out.withColumn("direction", direction(F.col("change_rate")))


def headline_text(head: DataFrame) -> DataFrame:
    """One sentence per segment and window with the numbers in a fixed order."""
    def pct_text(c):
        return F.format_string("%.2f", pct2(F.col(c)))

    sentence = F.concat(
        F.lit("Cohort "), F.col("current_dayno"),
        F.lit(" converted at "), pct_text("a_rate"),
        F.lit("% against "), F.col("n_hist").cast("string"),
        F.lit(" previous cohorts at "), pct_text("f_rate"),
        F.lit("%: "), F.col("direction"),
        F.lit(", relative change "), pct_text("change_rate"),
        F.lit("%."),
    )
    return head.select(*SEGMENT, "n_hist", sentence.alias("sentence"))


def change_trigger(head: DataFrame, threshold: float = 0.1, window: int = 4) -> DataFrame:
    """Segments whose newest cohort moved at least ``threshold`` (relative)
    against the ``window`` cohorts before it."""
    return head.where(
        (F.col("n_hist") == F.lit(window)) & (F.abs(F.col("change_rate")) >= F.lit(threshold))
    ).select(*SEGMENT, "a_rate", "f_rate", "change_rate", "direction")


def new_and_vanished_values(cells: DataFrame, max_windows: int = 8) -> DataFrame:
    """Keys present only in the newest cohort ('new') or only in a window's
    history ('vanished'), per segment, window and path.

    ``cells`` is the output of ``side_by_side``.
    """
    held = "exists(slice(users, 2, n), c -> c IS NOT NULL)"
    windows = F.expr(
        f"transform(sequence(1, least(CAST(windows AS INT), {max_windows})), "
        f"n -> named_struct('n_hist', n, 'held', {held}, 'hn', {_in_window('users', 'bigint')}))")
    now = F.col("users")[0]
    return (
        cells.select(*SEGMENT, "path_id", "key", now.alias("cur_n"), F.inline(windows))
        .where(F.col("cur_n").isNull() == F.col("held"))
        .select(*SEGMENT, "n_hist", "path_id", "key", F.when(F.col("held"), "vanished").otherwise("new").alias("status"),
                F.coalesce("cur_n", "hn").alias("n"))
    )


# Reference SQL (DuckDB).  Cohort numbering and end-mode windows of the
# newest snapshot for the lesson types with a catalogue, then history sums
# and the newest cohort beside them.
def _numbering_sql(rows: str) -> str:
    return f"""
SELECT school_subject, lesson_type, start_dayno,
       dense_rank() OVER (PARTITION BY school_subject, lesson_type ORDER BY start_dayno) AS ord,
       count(*) OVER (PARTITION BY school_subject, lesson_type) AS k,
       max(start_dayno) OVER (PARTITION BY school_subject, lesson_type) AS current_dayno
FROM (SELECT DISTINCT school_subject, lesson_type, start_dayno FROM {rows})"""


def _windows_sql(numbering: str) -> str:
    return f"""
SELECT c.school_subject, c.lesson_type, CAST(w.n_hist AS INTEGER) AS n_hist, c.current_dayno, c.start_dayno
FROM ({numbering}) c JOIN range(1, 9) w(n_hist)
  ON w.n_hist <= least(c.k - 1, 8) AND c.ord BETWEEN c.k - w.n_hist AND c.k - 1"""


NEWEST_ROWS_SQL = """(SELECT * FROM camp_enrolments WHERE ftime = (SELECT max(ftime) FROM camp_enrolments)
   AND lesson_type IN ('exp', 'train'))"""

HISTORY_WINDOWS_SQL = _windows_sql(_numbering_sql(NEWEST_ROWS_SQL))

HISTORY_START_MODE_SQL = f"""
WITH c AS ({_numbering_sql(NEWEST_ROWS_SQL)}),
s AS (SELECT school_subject, lesson_type, ord AS s FROM c WHERE start_dayno = '20260302')
SELECT c.school_subject, c.lesson_type, CAST(w.n_hist AS INTEGER) AS n_hist, c.start_dayno
FROM c JOIN s USING (school_subject, lesson_type) JOIN range(1, 9) w(n_hist)
  ON w.n_hist <= least(c.k - 1, 8) AND c.ord BETWEEN s.s AND s.s + w.n_hist - 1
"""

HEADLINE_SQL = f"""
WITH rows AS {NEWEST_ROWS_SQL},
w AS ({HISTORY_WINDOWS_SQL}),
tot AS (SELECT school_subject, lesson_type, start_dayno, count(*) AS n,
               sum(coalesce(is_transfer, 0)) AS t FROM rows GROUP BY ALL),
h AS (SELECT w.school_subject, w.lesson_type, w.n_hist, w.current_dayno, sum(tot.n) AS hn, sum(tot.t) AS ht
      FROM w JOIN tot USING (school_subject, lesson_type, start_dayno) GROUP BY ALL),
r AS (SELECT h.school_subject, h.lesson_type, h.n_hist, h.current_dayno,
             CAST(cur.t AS DOUBLE) / cur.n AS a_rate, CAST(h.ht AS DOUBLE) / h.hn AS f_rate
      FROM h JOIN tot cur ON cur.school_subject = h.school_subject AND cur.lesson_type = h.lesson_type
       AND cur.start_dayno = h.current_dayno)
SELECT *, a_rate / (f_rate + 0.000001) - 1 AS change_rate,
       CASE WHEN a_rate / (f_rate + 0.000001) - 1 > 0.000001 THEN 'up'
            WHEN a_rate / (f_rate + 0.000001) - 1 < -0.000001 THEN 'down' ELSE 'flat' END AS direction
FROM r
"""

CHANGE_TRIGGER_SQL = f"""
SELECT school_subject, lesson_type, a_rate, f_rate, change_rate, direction
FROM ({HEADLINE_SQL}) WHERE n_hist = 4 AND abs(change_rate) >= 0.1
"""


def _history_ctes() -> str:
    return f"""{CUBE_CTES_SQL},
wins AS ({_windows_sql(_numbering_sql('roots'))}),
hist AS (
  SELECT s.school_subject, s.lesson_type, w.n_hist, s.path_id, s.key,
         sum(s.n) AS hn, sum(s.t) AS ht, sum(s.parent_n) AS hpn, sum(s.parent_t) AS hpt
  FROM all_shares s JOIN wins w ON w.school_subject = s.school_subject
   AND w.lesson_type = s.lesson_type AND w.start_dayno = s.start_dayno
  GROUP BY ALL),
cvh AS (
  SELECT s.*, w.n_hist, coalesce(h.hn, 0) AS hn, coalesce(h.ht, 0) AS ht,
         coalesce(h.hpn, 0) AS hpn, coalesce(h.hpt, 0) AS hpt,
         s.n / greatest(s.parent_n, 1) AS n_share, s.t / greatest(s.parent_t, 1) AS t_share
  FROM all_shares s
  JOIN (SELECT DISTINCT school_subject, lesson_type, n_hist, current_dayno FROM wins) w
    ON w.school_subject = s.school_subject AND w.lesson_type = s.lesson_type AND w.current_dayno = s.start_dayno
  LEFT JOIN hist h ON h.school_subject = s.school_subject AND h.lesson_type = s.lesson_type
   AND h.n_hist = w.n_hist AND h.path_id = s.path_id AND h.key = s.key)"""


HISTORY_CTES_SQL = _history_ctes()

HISTORY_ROLLUP_SQL = f"""
WITH {HISTORY_CTES_SQL}
SELECT school_subject, lesson_type, n_hist, path_id, key, hn, ht, hpn, hpt FROM hist
"""

CURRENT_VS_HISTORY_SQL = f"""
WITH {HISTORY_CTES_SQL}
SELECT school_subject, lesson_type, n_hist, path_id, key, n, t, n_share, t_share, hn, ht, hpn, hpt
FROM cvh WHERE path_id <> 0
"""

NEW_AND_VANISHED_VALUES_SQL = f"""
WITH {HISTORY_CTES_SQL},
cur AS (SELECT school_subject, lesson_type, n_hist, path_id, key, n FROM cvh WHERE path_id <> 0),
old AS (SELECT school_subject, lesson_type, n_hist, path_id, key, hn FROM hist WHERE path_id <> 0)
SELECT coalesce(cur.school_subject, old.school_subject) AS school_subject,
       coalesce(cur.lesson_type, old.lesson_type) AS lesson_type,
       coalesce(cur.n_hist, old.n_hist) AS n_hist,
       coalesce(cur.path_id, old.path_id) AS path_id,
       coalesce(cur.key, old.key) AS key,
       CASE WHEN old.hn IS NULL THEN 'new' ELSE 'vanished' END AS status,
       coalesce(cur.n, old.hn) AS n
FROM cur FULL JOIN old ON cur.school_subject = old.school_subject AND cur.lesson_type = old.lesson_type
 AND cur.n_hist = old.n_hist AND cur.path_id = old.path_id AND cur.key = old.key
WHERE cur.n IS NULL OR old.hn IS NULL
"""
