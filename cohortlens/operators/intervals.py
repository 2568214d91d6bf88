"""How much a reason's influence may vary by chance.

The enrolments are redrawn: every order gets an independent Poisson(1) number
of copies, and the influence is computed again from the copies.  Orders that
count alike for a cell and its parent can be drawn together, since their
copies add up to a Poisson number with their count as its mean.  So the draws
of a cell need only its counts and its parent's in each cohort, however many
orders these stand for.  The few orders with several rows are grouped by what
they add.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.metrics import path_parent
from cohortlens.operators.cube import keyed_cells
from cohortlens.operators.search import MIX
from cohortlens.sources.tables import COHORT, SEGMENT

CELL = (*SEGMENT, "path_id", "key")
#: With 1,000 draws the ends of a 90% range are off by more than 2 percentage points of rank in 0.4% of cases.
DRAWS = 1000


def repeated_orders(rows: DataFrame, paths: DataFrame, steps: DataFrame, targets: DataFrame) -> DataFrame:
    """What orders with several rows add to each target cell and its parent: ``CELL, repeated``.

    ``rows`` are prepared rows with ``buy_order_id``.  ``repeated`` lists ``orders``, how many orders add the same
    ``parts``: for each cohort its ``place`` (0 for the newest, else the first
    window that holds it), rows and conversions in the cell (``n, t``) and in the parent (``pn, pt``).
    """
    several = rows.groupBy("buy_order_id").agg(F.count("*").alias("rows")).where("rows > 1").select("buy_order_id")
    places = steps.select(*SEGMENT, COHORT, F.col("first_n").alias("place")).unionByName(
        steps.select(*SEGMENT, F.col("current_dayno").alias(COHORT), F.lit(0).alias("place")).distinct())
    keyed = (
        keyed_cells(rows.join(several, "buy_order_id", "left_semi").withColumn("t", F.col("is_transfer")), paths, with_root=True)
        .join(places, [*SEGMENT, COHORT]).select(*SEGMENT, "path_id", "key", "place", "buy_order_id", "t")
    )
    cell = F.struct("path_id", "key").alias("cell")
    own = targets.select(*SEGMENT, cell, F.lit(True).alias("own"), "path_id", "key")
    above = targets.select(*SEGMENT, cell, F.lit(False).alias("own"), F.col("parent_path_id").alias("path_id"), path_parent(F.col("key")).alias("key"))
    count = lambda where, what: F.coalesce(F.sum(F.when(where, what)), F.lit(0))
    return (
        keyed.join(own.unionByName(above), list(CELL))
        .groupBy(*SEGMENT, "cell", "buy_order_id", "place").agg(
            count(F.col("own"), 1).alias("n"), count(F.col("own"), F.col("t")).alias("t"),
            count(~F.col("own"), 1).alias("pn"), count(~F.col("own"), F.col("t")).alias("pt"))
        .groupBy(*SEGMENT, "cell", "buy_order_id").agg(F.sort_array(F.collect_list(F.struct("place", "n", "t", "pn", "pt"))).alias("parts"))
        .groupBy(*SEGMENT, "cell", "parts").agg(F.count("*").alias("orders"))
        .groupBy(*SEGMENT, "cell").agg(F.collect_list(F.struct("orders", "parts")).alias("repeated"))
        .select(*SEGMENT, "cell.*", "repeated")
    )


def redrawn_counts(draw: np.random.Generator, draws: int, own: np.ndarray, parent: np.ndarray, repeated: list) -> np.ndarray:
    """Rows and conversions of a cell and its parent in each cohort, for each draw: shape (4, draws, cohorts).

    ``own`` and ``parent`` have rows and conversions by cohort, shape (2, cohorts).
    """
    out = np.zeros((4, draws, own.shape[1]))
    alone, alone_parent = own.astype(float), parent.astype(float)
    for orders, parts in repeated:
        copies = draw.poisson(orders, draws)
        for place, *added in parts:
            out[:, :, place] += np.outer(added, copies)
            alone[:, place] -= np.multiply(orders, added[:2])
            alone_parent[:, place] -= np.multiply(orders, added[2:])
    rest = alone_parent - alone
    kinds = [alone[1], alone[0] - alone[1], rest[1], rest[0] - rest[1]]
    won, lost, rest_won, rest_lost = (draw.poisson(np.maximum(k, 0), (draws, own.shape[1])) for k in kinds)
    out += np.stack([won + lost, won, won + lost + rest_won + rest_lost, won + rest_won])
    return out


def influences(counts: np.ndarray, window: int, level: int, min_support: int) -> tuple[np.ndarray, np.ndarray]:
    """Mix and rate influence in percentage points for each draw, by the rules of the report."""
    n, t, pn, pt = counts
    over = lambda x: x[:, 1:window + 1].sum(axis=1)
    ratio = lambda a, b: np.divide(a, b, out=np.zeros(len(a)), where=b > 0)
    hn, ht = over(n), over(t)
    p, a = ratio(n[:, 0], np.maximum(pn[:, 0], 1)), ratio(t[:, 0], n[:, 0])
    q = ratio(hn, over(np.where(n > 0, pn, 0)))
    borrowed = ratio(over(pt), over(pn)) if level > 1 else np.zeros(len(hn))
    f = np.where(hn >= min_support, ratio(ht, hn), borrowed)
    return 100 * f * (p - q), 100 * (a - f) * p


def reason_intervals(reasons: DataFrame, cells: DataFrame, links: DataFrame, rows: DataFrame, paths: DataFrame,
                     steps: DataFrame, min_support: int = 30, draws: int = DRAWS) -> DataFrame:
    """Each reason's influence with the 5% and 95% points of its variation, and whether these agree in sign.

    ``reasons`` come from the reason search, ``cells`` from ``newest_cells``.
    Equal input gives equal output: a cell's draws start from a hash of its key.
    """
    is_mix = F.col("reason_type") == MIX
    influence = 100 * F.when(is_mix, F.col("f_rate") * (F.col("c0") - F.col("c1"))).otherwise((F.col("t0") - F.col("f_rate")) * F.col("c0"))
    targets = (
        reasons.groupBy(*CELL, "lvl").agg(F.collect_list(F.struct("n_hist", "reason_type", influence.alias("influence"))).alias("reasons"))
        .join(links.select("path_id", "parent_path_id"), "path_id")
    )
    counts = cells.select(*CELL, F.col("users").alias("n"), F.col("successes").alias("t"))
    parents = cells.select(*SEGMENT, F.col("path_id").alias("parent_path_id"), F.col("key").alias("pkey"),
                           F.col("users").alias("pn"), F.col("successes").alias("pt"))
    known = (
        targets.join(counts, list(CELL)).withColumn("pkey", path_parent(F.col("key")))
        .join(parents, [*SEGMENT, "parent_path_id", "pkey"])
        .join(repeated_orders(rows, paths, steps, targets), list(CELL), "left")
        .withColumn("seed", F.xxhash64(*CELL))
    )

    def simulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        as_array = lambda *sides: np.nan_to_num(np.array([np.asarray(s, float) for s in sides]))
        for batch in batches:
            out = []
            for r in batch.itertuples(index=False):
                draw = np.random.Generator(np.random.Philox(key=r.seed & (1 << 64) - 1))
                repeated = [(x["orders"], [tuple(p[c] for c in ("place", "n", "t", "pn", "pt")) for p in x["parts"]])
                            for x in (r.repeated if r.repeated is not None else [])]
                counts = redrawn_counts(draw, draws, as_array(r.n, r.t), as_array(r.pn, r.pt), repeated)
                for reason in r.reasons:
                    found = influences(counts, reason["n_hist"], r.lvl, min_support)[reason["reason_type"] != MIX]
                    low, high = np.quantile(found, [0.05, 0.95])
                    out.append((r.school_subject, r.lesson_type, reason["n_hist"], r.path_id, r.key, reason["reason_type"],
                                reason["influence"], low, high, bool(low > 0 and high > 0 or low < 0 and high < 0)))
            yield pd.DataFrame(out, columns=[f.split()[0] for f in schema.split(", ")])

    schema = ("school_subject string, lesson_type string, n_hist int, path_id long, key array<string>, reason_type string, "
              "influence double, low double, high double, is_clear boolean")
    # Sorted lists, so that a cell's draws don't depend on the order in which tasks finish.
    known = known.withColumn("repeated", F.sort_array("repeated"))
    return known.repartition(*CELL).select(
        *CELL, "lvl", "seed", "reasons", "n", "t", "pn", "pt", "repeated").mapInPandas(simulate, schema)
