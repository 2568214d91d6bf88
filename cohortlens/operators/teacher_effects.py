"""Each teacher's own effect on conversion, with cohort and channel held equal.

A penalised logistic regression has one effect for every cohort, channel and
teacher.  Rows with equal values are counted first, so the model is fitted on
weighted combinations rather than on enrolments.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.tables import COHORT, SEGMENT

RESULT = "teacher_id string, users long, transfers long, expected double, odds_ratio double"


def teacher_effects(rows: DataFrame) -> DataFrame:
    """Users, conversions, the conversions to expect without the teacher's effect, and the effect as an odds ratio.

    Effects minimise the summed log loss plus half the sum of their squares, so
    a teacher with few enrolments stays near 1.  A missing value is a value of its
    own; enrolments without a teacher take part but have no row.  Without both
    converted and other enrolments there is nothing to learn, and no row.

    The model holds one number for each teacher and channel on the driver.
    """
    factors = {"cohort": F.to_json(F.struct(*SEGMENT, COHORT))} | {
        c: F.concat(F.when(F.col(c).isNull(), "-").otherwise("+"), F.coalesce(c, F.lit("")))
        for c in ("channel_level_1", "channel_level_2", "teacher_id")}
    counted = rows.groupBy(*[v.alias(k) for k, v in factors.items()]).agg(
        F.count("*").alias("users"), F.coalesce(F.sum("is_transfer"), F.lit(0)).cast("long").alias("transfers"))
    total = counted.agg(F.sum("users"), F.sum("transfers")).first()
    if not total[0] or total[1] in (0, total[0]):
        return rows.sparkSession.createDataFrame([], RESULT)

    places, codes = [f"{f}_place" for f in factors], [f"{f}_code" for f in factors]
    features = Pipeline(stages=[
        StringIndexer(inputCols=[*factors], outputCols=places, stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=places, outputCols=codes, dropLast=False),
        VectorAssembler(inputCols=codes, outputCol="features"),
    ]).fit(counted).transform(counted)
    outcome = lambda label, n: F.struct(F.lit(label).alias("label"), n.alias("weight"))
    both = F.array(outcome(1.0, F.col("transfers")), outcome(0.0, F.col("users") - F.col("transfers")))
    outcomes = features.select("features", F.inline(both)).where("weight > 0")
    # The loss is averaged over the weights, so the penalty is too.
    model = LogisticRegression(
        weightCol="weight", regParam=1 / total[0], standardization=False, tol=1e-10, maxIter=1000).fit(outcomes)

    teachers = features.select("teacher_id_place").distinct().count()
    effects = rows.sparkSession.createDataFrame(
        [(float(i), float(e)) for i, e in enumerate(model.coefficients.toArray()[-teachers:])], "teacher_id_place double, effect double")
    log_odds = vector_to_array("rawPrediction")[1] - F.col("effect")
    return (
        model.transform(features).join(effects, "teacher_id_place").where(F.col("teacher_id").startswith("+"))
        .groupBy("teacher_id").agg(
            F.sum("users").alias("users"), F.sum("transfers").alias("transfers"),
            F.sum(F.col("users") / (1 + F.exp(-log_odds))).alias("expected"), F.exp(F.first("effect")).alias("odds_ratio"))
        .withColumn("teacher_id", F.expr("substr(teacher_id, 2)"))
    )
