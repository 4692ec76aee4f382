"""Learned views of the metrics: peer clusters and year-ahead pass models (Spark ML)."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garpscan import schemas
from garpscan.config import DEFAULT_CRITERIA, DEFAULT_WINDOWS, Criteria, ScreenWindows
from garpscan.functions.numbers import is_finite
from garpscan.operators.metrics import criteria_predicate, passes
from garpscan.operators.names import join_names
from garpscan.plans.backtest import RunSet
from garpscan.session import ensure_checkpoint_dir

PEER_FEATURES = ("PER", "PBR", "ROE", "Sales_growth", "OP_growth")


#: Shares of the companies whose values are drawn in at either end before clustering.
CLIPPED = (0.05, 0.95)


def _all_finite(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(c)
    return cond


def _finite_rows(df: DataFrame, cols) -> DataFrame:
    return df.where(_all_finite(cols))


def peer_clusters(metrics: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster companies on standardised valuation, profitability and growth (k-means).

    Every company is returned.  Those with all five metrics get a ``cluster``;
    the others have no place among them and get null.  Values beyond the outer
    ``CLIPPED`` shares, infinite growth among them, count as the value at that
    share: a single extreme company would otherwise form a cluster of its own.
    Training is distributed (Spark ML k-means over the feature vectors).
    """
    companies = metrics.select("Code", *PEER_FEATURES)
    complete = F.lit(True)
    for f in PEER_FEATURES:
        complete = complete & F.col(f).isNotNull()
    rows = companies.where(complete)
    unplaced = companies.where(~complete).select("Code", F.lit(None).cast("int").alias("cluster"), *PEER_FEATURES)
    # One row: how many companies there are, and two values per metric among the finite ones.
    finite = {f: F.when(is_finite(f), F.col(f)) for f in PEER_FEATURES}
    known = rows.agg(
        F.count("*").alias("n"), *[F.percentile_approx(x, list(CLIPPED), 10_000).alias(f) for f, x in finite.items()]
    ).first()
    n = known["n"]
    if min(k, n) < 2:
        # One company (or k = 1) forms a single cluster; k-means needs k >= 2.
        return rows.select("Code", F.lit(0).alias("cluster"), *PEER_FEATURES).unionByName(unplaced)
    bounds = {f: known[f] or (0.0, 0.0) for f in PEER_FEATURES}
    clipped = rows.withColumns({
        f"near_{f}": F.greatest(F.least(F.col(f), F.lit(high)), F.lit(low)) for f, (low, high) in bounds.items()
    })
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"near_{f}" for f in PEER_FEATURES], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    placed = pipeline.fit(clipped).transform(clipped)
    return placed.select("Code", F.col("cluster").cast("int"), *PEER_FEATURES).unionByName(unplaced)


def peer_relative_screen(
    metrics: DataFrame, master: DataFrame, k: int = 5, seed: int = 7, name_col: str | None = None
) -> DataFrame:
    """Every company against the medians of its peer cluster; ``matched`` if it is at least as good on all five.

    A median is exact and taken over finite values, for PER and PBR over
    positive ones; a cluster holds at most the listed companies.
    """
    # Stored once, so that medians and rows come from the same clusters.
    ensure_checkpoint_dir(metrics.sparkSession)
    clusters = peer_clusters(metrics, k, seed).select("Code", "cluster").checkpoint()
    rows = metrics.join(clusters, "Code", "left")

    def usable(f: str) -> Column:
        wanted = is_finite(f) & (F.col(f) > 0) if f in ("PER", "PBR") else is_finite(f)
        return F.when(wanted, F.col(f))

    medians = rows.where("cluster IS NOT NULL").groupBy("cluster").agg(
        *[F.median(usable(f)).alias(f"{f}_median") for f in PEER_FEATURES]
    )
    limits = passes(*[F.col(f"{f}_median") for f in PEER_FEATURES])
    judged = rows.join(F.broadcast(medians), "cluster", "left").withColumn("matched", F.coalesce(limits, F.lit(False)))
    return join_names(judged, master, name_col).select(
        "Code", "CompanyName", "Price", *PEER_FEATURES, "cluster", *[f"{f}_median" for f in PEER_FEATURES], "matched"
    )


def monthly_as_of(fin: DataFrame, windows: ScreenWindows = DEFAULT_WINDOWS) -> DataFrame:
    """Month-start dates whose screen windows fall inside the filings' date range."""
    row = fin.agg(F.min("DiscDate").alias("lo"), F.max("DiscDate").alias("hi")).first()
    spark = fin.sparkSession
    if row["lo"] is None:
        return spark.createDataFrame([], "as_of date")
    first = row["lo"] + dt.timedelta(days=windows.lag_days + windows.window_days + windows.year_days)
    last = row["hi"] + dt.timedelta(days=windows.lag_days + 1)
    return spark.range(1).select(
        F.explode(F.sequence(F.trunc(F.lit(first), "month"), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("as_of")
    )


def year_later_pairs(
    fin: DataFrame, bars: DataFrame, label: F.Column, as_of: dt.date, windows: ScreenWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Metrics at monthly dates with ``label`` twelve months later, all known by ``as_of``.

    A company without a filing a year later counts as not holding the label.
    The panel is one set-based backtest over the month grid.
    """
    grid = monthly_as_of(fin, windows).where(F.col("as_of") <= F.lit(as_of))
    panel = RunSet(fin, bars, grid.withColumn("run_id", F.monotonically_increasing_id()), windows).metrics()
    # Month starts stay month starts, also across 29 February.
    year_before = F.add_months("as_of", -12)
    later = panel.select(year_before.alias("as_of"), "Code", label.cast("double").alias("label"))
    followed = grid.select(year_before.alias("as_of"))
    return panel.join(F.broadcast(followed), "as_of").join(later, ["as_of", "Code"], "left").fillna(0.0, ["label"])


def year_later_model(pairs: DataFrame, current: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Fit a logistic regression of a year-later label on ``features``; score ``current``.

    Returns every current company with ``probability``: the modelled chance
    that the label holds a year after its metrics.  Infinite or missing
    features are left out of training and give a null score.
    """
    cols = ["Code", *features]
    model = fit_chance(_finite_rows(pairs, features), features)
    scored = score(model, _finite_rows(current, features).select(*cols), ["Code"])
    return current.select(*cols).join(scored, "Code", "left")


def fit_chance(train: DataFrame, features: tuple[str, ...]) -> PipelineModel | float | None:
    """A logistic regression of ``label`` (0/1) on ``features``, fitted by Spark ML.

    With a single class (or no rows) there is nothing to separate: the result
    is that class's share (or None), used as a constant chance.
    """
    if train.select("label").distinct().count() < 2:
        return train.agg(F.avg("label")).first()[0]
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(labelCol="label", featuresCol="features"),
    ]
    return Pipeline(stages=stages).fit(train)


def score(model: PipelineModel | float | None, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Add ``probability``: the fitted chance that ``label`` holds for each row."""
    if not isinstance(model, PipelineModel):
        return rows.select(*keep, F.lit(model).cast("double").alias("probability"))
    return model.transform(rows).select(*keep, vector_to_array("probability")[1].alias("probability"))


def growth_persistence(
    fin: DataFrame, current: DataFrame, as_of: dt.date, min_growth: float = 10.0,
    windows: ScreenWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Chance that a company growing both sales and operating profit by ``min_growth``% still does a year later.

    Learned from companies that grew as much; growth needs no prices.
    """
    growing = (F.col("Sales_growth") >= min_growth) & (F.col("OP_growth") >= min_growth)
    no_bars = fin.sparkSession.createDataFrame([], schemas.DAILY_BARS)
    pairs = year_later_pairs(fin, no_bars, F.coalesce(growing, F.lit(False)), as_of, windows)
    return year_later_model(pairs.where(growing), current.where(growing), ("Sales_growth", "OP_growth"))


def screen_pass_chance(
    fin: DataFrame, bars: DataFrame, current: DataFrame, as_of: dt.date, criteria: Criteria = DEFAULT_CRITERIA,
    windows: ScreenWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Chance that each company passes the five-limit screen a year after its current metrics."""
    passes = F.coalesce(criteria_predicate(criteria), F.lit(False))
    return year_later_model(year_later_pairs(fin, bars, passes, as_of, windows), current, PEER_FEATURES)
