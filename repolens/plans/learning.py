"""Models learned from the linked history: fix classifier and defect forecast.

Both use Spark ML, so features are built by DataFrame transformations and
the models are fitted by distributed tree-aggregated optimisation; nothing
is gathered on the driver but the model coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..session import shared_dir
from ..stored_tables import written_once
from .links import KEY, with_fixes
from .reports import changes

DEFECT = "Defect"
HASH_FEATURES = 1 << 18
# Split on anything but letters and digits; camel-case words stay whole.
# Far beyond what the fits need: their tolerance ends them.
MAX_ITERATIONS = 10_000
TOKEN_PATTERN = "[^\\p{L}\\p{N}]+"


def _commit_text() -> Column:
    """Subject words (the key removed) and every changed path, as one text."""
    return F.lower(F.concat_ws(" ", F.col("message"), F.array_join(F.col("files.path"), " ")))


def _labelled_commits(commits: DataFrame, latest: DataFrame, type_: str) -> DataFrame:
    issues = latest.select(*KEY, (F.col("type") == type_).alias("is_defect"),
                           F.lit(True).alias("linked"))
    # Commits without a key match nothing, so they do not meet in the join.
    keyed = commits.where(F.col("project").isNotNull()).join(issues, list(KEY), "left")
    rest = commits.where(F.col("project").isNull())
    return (keyed.unionByName(rest, allowMissingColumns=True)
            .select("hash", "author", "time", C.story_id("project", "story").alias("story_id"),
                    _commit_text().alias("text"),
                    F.coalesce("linked", F.lit(False)).alias("linked"),
                    F.col("is_defect").cast("double").alias("label")))


def fix_classifier_pipeline(reg: float = 0.3, max_iter: int = MAX_ITERATIONS) -> Pipeline:
    """Word presence (hashed) into a regularised logistic regression.

    The regularisation keeps the model at the base rate when words carry no
    signal, instead of fitting noise.
    """
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=TOKEN_PATTERN, minTokenLength=1),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASH_FEATURES, binary=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                           maxIter=max_iter),
    ])


def fit_fix_classifier(commits: DataFrame, latest: DataFrame, type: str = DEFECT
                       ) -> PipelineModel:
    """Fit on commits linked to an issue: label 1 when the issue is a defect."""
    train = _labelled_commits(commits, latest, type).where(F.col("linked"))
    return fix_classifier_pipeline().fit(train)


def bug_fix_commit_classifier(commits: DataFrame, latest: DataFrame, type: str = DEFECT,
                              threshold: float = 0.5) -> DataFrame:
    """Score every commit not linked to an issue as a probable defect fix.

    Trained on the linked commits, from subject words and changed paths.
    Returns hash, author, time, story_id (null without a key),
    fix_probability and is_fix (probability at least ``threshold``).
    """
    shared_dir(commits.sparkSession)
    # Written once to the shared folder: the fit passes over the linked
    # commits many times, and scoring reads the rest.
    labelled = _labelled_commits(commits, latest, type).checkpoint()
    model = fix_classifier_pipeline().fit(labelled.where(F.col("linked")))
    scored = model.transform(labelled.where(~F.col("linked")))
    p = vector_to_array("probability")[1]
    return scored.select("hash", "author", "time", "story_id",
                         p.alias("fix_probability"), (p >= threshold).alias("is_fix"))


def _period(ts: str = "time") -> Column:
    """Calendar quarter of a commit as a running index (year * 4 + quarter - 1), UTC."""
    t = C.local_time(ts)
    return F.year(t) * 4 + F.quarter(t) - 1


FORECAST_FEATURES = ("changes", "fix_changes", "authors", "churn", "total_changes",
                     "total_fix_changes", "active_periods")


def file_period_history(commits: DataFrame, latest: DataFrame, type: str = DEFECT) -> DataFrame:
    """Per file and quarter since its first change: the quarter's activity and the history so far.

    Quarters without a change count too, up to the newest quarter of all files.
    label is 1 when the file receives a defect-fix change in the next quarter. Totals are
    summed over the quarters with changes; those without follow from the one before them,
    and are added last, so that they are neither shuffled nor sorted.
    """
    # Changes are reduced per (file, quarter, author, issue key) before they
    # meet the issues, so a hot key crosses the join as a few rows.
    per_key = (changes(commits)
               .groupBy(F.col("path").alias("file"), _period().alias("period"), "author", *KEY)
               .agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.col("added").cast("bigint") + F.col("removed")).alias("lines")))
    ch = with_fixes(per_key, latest, type, "file")
    panel = written_once(
        ch.where(F.col("period").isNotNull()).groupBy("file", "period")
        .agg(F.sum("n").alias("changes"),
             F.sum(F.when(F.col("is_fix"), F.col("n")).otherwise(0)).alias("fix_changes"),
             F.count_distinct("author").alias("authors"),
             F.coalesce(F.sum("lines"), F.lit(0)).alias("churn")), "file-quarters")
    newest = panel.agg(F.max("period")).first()[0]
    order = Window.partitionBy("file").orderBy("period")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    following = F.lead(F.struct("period", "fix_changes")).over(order)
    known = (panel
             .withColumn("total_changes", F.sum("changes").over(upto))
             .withColumn("total_fix_changes", F.sum("fix_changes").over(upto))
             .withColumn("active_periods", F.count(F.lit(1)).over(upto))
             .withColumn("following", following))
    until = F.coalesce(F.col("following.period") - 1, F.lit(newest).cast("int"))
    own = [F.when(F.col("quarter") == F.col("period"), F.col(c)).otherwise(0).alias(c)
           for c in ("changes", "fix_changes", "authors", "churn")]
    fixed_next = (F.col("quarter") == F.col("following.period") - 1) & (
        F.col("following.fix_changes") > 0)
    return known.withColumn("quarter", F.explode(F.sequence("period", until))).select(
        "file", F.col("quarter").alias("period"), *own,
        "total_changes", "total_fix_changes", "active_periods",
        F.coalesce(fixed_next.cast("double"), F.lit(0.0)).alias("label"))


def defect_prone_files_forecast(commits: DataFrame, latest: DataFrame, type: str = DEFECT,
                                until: DataFrame | None = None) -> DataFrame:
    """Probability that each file gets a defect-fix change in the next quarter.

    Every file is scored as of one quarter, the newest one, for the quarter
    after it. ``until`` is a one-row table whose only column is the time at
    which the history was taken: commits dated later come from bad clocks and
    are left out. The model is fitted on quarters whose next quarter is
    complete. Returns file, period (the newest quarter's index), the history
    features and fix_probability.
    """
    shared_dir(commits.sparkSession)
    if until is not None:
        commits = (commits.join(until.toDF("until_"), F.lit(True))
                   .where("until_ is null or time <= until_").drop("until_"))
    hist = written_once(file_period_history(commits, latest, type), "file-history")
    last = hist.agg(F.max("period")).scalar()
    feats = [F.log1p(F.col(c).cast("double")).alias(c) for c in FORECAST_FEATURES]
    data = hist.select("file", "period", "label", *FORECAST_FEATURES,
                       F.array(*feats).alias("_f"))
    assembler = VectorAssembler(inputCols=[f"x{i}" for i in range(len(FORECAST_FEATURES))],
                                outputCol="features")
    data = data.select("*", *[F.col("_f")[i].alias(f"x{i}")
                              for i in range(len(FORECAST_FEATURES))])
    train = data.where(F.col("period") < last - 1)
    model = Pipeline(stages=[assembler, LogisticRegression(labelCol="label", regParam=0.01,
                                                           maxIter=MAX_ITERATIONS)]).fit(train)
    scored = model.transform(data.where(F.col("period") == last))
    return scored.select("file", "period", *FORECAST_FEATURES,
                         vector_to_array("probability")[1].alias("fix_probability"))
