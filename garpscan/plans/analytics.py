"""Analyses built on screen results and company metrics."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from garpscan.config import DEFAULT_CRITERIA, DEFAULT_WINDOWS, Criteria, ScreenWindows
from garpscan.functions.dates import is_weekday
from garpscan.functions.numbers import is_finite
from garpscan.functions.text import DEFAULT_LABELS, DigestLabels
from garpscan.operators.snapshot import latest_close
from garpscan.plans.backtest import digests

# Limits of the threshold sweep: every combination is one grid point.
SWEEP_PER_MAX = (10.0, 15.0, 20.0, 25.0, 30.0)
SWEEP_PBR_MAX = (1.0, 2.0, 3.0, 4.0)
SWEEP_ROE_MIN = (5.0, 8.0, 10.0, 12.0, 15.0)
SWEEP_GROWTH_MIN = (0.0, 5.0, 10.0, 15.0, 20.0)


def default_runs_that_ran(runs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Default-label runs with all inputs, numbered ``idx`` in ``(as_of, run_id)`` order.

    The numbering is a window over the runs table (one row per screening
    request), not over the data.
    """
    ran = runs.where(F.col("label") == "default").join(
        inputs.where("ok").select("run_id"), "run_id"
    ).select("run_id", "as_of")
    return ran.withColumn("idx", F.row_number().over(Window.orderBy("as_of", "run_id")))


def match_changes(matches: DataFrame, ordered_runs: DataFrame) -> DataFrame:
    """Codes entering or leaving the default screen between consecutive default runs."""
    codes = matches.select("run_id", "Code").distinct().join(ordered_runs, "run_id")
    cur = codes.select("idx", "Code")
    prev = codes.select((F.col("idx") + 1).alias("idx"), "Code")
    runs_after_first = ordered_runs.where(F.col("idx") > 1)
    entered = cur.join(prev, ["idx", "Code"], "left_anti").withColumn("change", F.lit("entered"))
    left = prev.join(cur, ["idx", "Code"], "left_anti").withColumn("change", F.lit("left"))
    return (
        entered.unionByName(left)
        .join(runs_after_first, "idx")
        .select("run_id", "as_of", "Code", "change")
    )


def digest_history(
    matches: DataFrame, ordered_runs: DataFrame, inputs: DataFrame, labels: DigestLabels = DEFAULT_LABELS
) -> DataFrame:
    """Every default run's digest with the codes that entered and left since the run before.

    Both lists are null for the first run.  A run's codes are at most the
    listed companies, so they fit one row.
    """
    of_run = matches.join(ordered_runs.select("run_id"), "run_id", "left_semi")
    codes = of_run.groupBy("run_id").agg(F.array_sort(F.collect_set("Code")).alias("codes"))
    none = F.array().cast("array<string>")
    listed = ordered_runs.join(codes, "run_id", "left").withColumn("codes", F.coalesce("codes", none))
    listed = listed.withColumn("before", F.lag("codes").over(Window.orderBy("idx")))
    return listed.join(digests(of_run, inputs, labels), "run_id").select(
        "run_id", "as_of", "n_matches", "body",
        F.array_except("codes", "before").alias("entered_codes"), F.array_except("before", "codes").alias("left_codes"),
    )


def match_streaks(matches: DataFrame, ordered_runs: DataFrame) -> DataFrame:
    """Per company: runs matched, its longest run of consecutive matching default runs."""
    hits = matches.select("run_id", "Code").distinct().join(ordered_runs, "run_id")
    # Gaps and islands: within a streak, idx - rank is constant.  One window
    # partition per company holds at most one row per run.
    island = F.col("idx") - F.row_number().over(Window.partitionBy("Code").orderBy("idx"))
    streaks = hits.withColumn("island", island).groupBy("Code", "island").agg(
        F.count(F.lit(1)).alias("length"),
        F.min("as_of").alias("from_"),
        F.max("as_of").alias("to_"),
        F.min("idx").alias("start"),
    )
    best = streaks.groupBy("Code").agg(
        F.sum("length").alias("runs_matched"),
        F.max_by(F.struct("length", "from_", "to_"), F.struct("length", -F.col("start"))).alias("b"),
    )
    return best.select(
        "Code", F.col("runs_matched").cast("bigint"), F.col("b.length").cast("bigint").alias("longest"),
        F.col("b.from_").alias("longest_from"), F.col("b.to_").alias("longest_to"),
    )


def code_sectors(master: DataFrame) -> DataFrame:
    """One sector per Code: the least non-null SectorName of its master rows."""
    return master.groupBy("Code").agg(F.min("SectorName").alias("SectorName"))


def matches_by_sector(matches: DataFrame, master: DataFrame) -> DataFrame:
    """Distinct matching companies per run and sector."""
    return (
        matches.select("run_id", "Code").join(code_sectors(master), "Code", "left")
        .groupBy("run_id", "SectorName")
        .agg(F.count_distinct("Code").cast("bigint").alias("companies"))
    )


def forward_returns(
    matches: DataFrame, ordered_runs: DataFrame, bars: DataFrame, horizon: int = 20,
    since: dt.date | None = None,
) -> DataFrame:
    """Return of each default-run match from its price to the close ``horizon`` market days later.

    ``since`` (no later than the earliest snapshot day) prunes older bars from
    both scans; market days are counted from there, which leaves the exit
    days unchanged.
    """
    if since is not None:
        bars = bars.where(F.col("Date") >= F.lit(since))
    days = bars.where(is_weekday("Date")).select("Date").distinct()
    # Market days are bounded by the calendar: numbering them is a small job.
    numbered = days.withColumn("n", F.row_number().over(Window.orderBy("Date")))
    exit_of = numbered.select(F.col("Date").alias("snapshot_date"), (F.col("n") + horizon).alias("n")).join(
        numbered.select(F.col("Date").alias("exit_date"), "n"), "n", "left"
    ).drop("n")
    picks = matches.join(ordered_runs.select("run_id"), "run_id").select(
        "run_id", "Code", "snapshot_date", F.col("Price").alias("start_price")
    ).distinct()
    with_exit = picks.join(F.broadcast(exit_of), "snapshot_date", "left")
    exits = with_exit.select("exit_date").distinct().where(F.col("exit_date").isNotNull())
    closes = latest_close(bars.join(F.broadcast(exits.withColumnRenamed("exit_date", "Date")), "Date", "left_semi"))
    out = with_exit.join(
        closes.select(F.col("Date").alias("exit_date"), "Code", F.col("Price").alias("exit_price")),
        ["exit_date", "Code"], "left",
    )
    ret = F.when(F.col("exit_price").isNotNull() & F.col("start_price").isNotNull()
                 & (F.col("start_price") != 0), F.col("exit_price") / F.col("start_price") - 1)
    return out.select("run_id", "Code", "start_price", "exit_date", "exit_price", ret.alias("ret"))


def metric_quantiles(metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p10..p90 of PER, PBR and ROE per run over finite values (Greenwald-Khanna sketches).

    ``accuracy`` bounds the rank error to about 1/accuracy of the group size
    with fixed memory per group.
    """
    long = metrics.select(
        "run_id",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("v")) for m in ("PER", "PBR", "ROE")])).alias("x"),
    ).select("run_id", "x.metric", "x.v").where(is_finite("v"))
    q = long.groupBy("run_id", "metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.1, 0.25, 0.5, 0.75, 0.9], accuracy).alias("p"),
    )
    return q.select("run_id", "metric", "n", *[F.col("p")[i].alias(f"p{k}") for i, k in enumerate((10, 25, 50, 75, 90))])


def _first_index_at_most(value, limits) -> F.Column:
    """Index of the smallest upper limit the value stays under (null if none)."""
    expr = None
    for i, lim in enumerate(limits):
        cond = value <= F.lit(lim)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def _last_index_at_least(value, limits) -> F.Column:
    """Index of the largest lower limit the value reaches (null if none)."""
    expr = None
    for i in reversed(range(len(limits))):
        cond = value >= F.lit(limits[i])
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def _lookup(index_col: str, values) -> F.Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), F.col(index_col) + 1)


#: The axes of the limit grid, their values, and whether a greater value admits more companies.
LIMIT_AXES = {
    "per_max": (SWEEP_PER_MAX, True),
    "pbr_max": (SWEEP_PBR_MAX, True),
    "roe_min": (SWEEP_ROE_MIN, False),
    "growth_min": (SWEEP_GROWTH_MIN, False),
}


def with_limit_cell(metrics: DataFrame) -> DataFrame:
    """Add each company's place on every limit axis: its tightest limit met, null where it meets none."""
    c = F.col
    growth = F.least(c("Sales_growth"), c("OP_growth"))
    usable = (
        c("PER").isNotNull() & (c("PER") > 0) & c("PBR").isNotNull() & (c("PBR") > 0)
        & c("ROE").isNotNull() & c("Sales_growth").isNotNull() & c("OP_growth").isNotNull()
    )
    return metrics.withColumns({
        "per_max": F.when(usable, _first_index_at_most(c("PER"), SWEEP_PER_MAX)),
        "pbr_max": F.when(usable, _first_index_at_most(c("PBR"), SWEEP_PBR_MAX)),
        "roe_min": F.when(usable, _last_index_at_least(c("ROE"), SWEEP_ROE_MIN)),
        "growth_min": F.when(usable, _last_index_at_least(growth, SWEEP_GROWTH_MIN)),
    })


def grid_cells() -> F.Column:
    """Every cell of the limit grid, as an array of places on the axes."""
    sizes = [len(values) for values, _ in LIMIT_AXES.values()]

    def places(cell: F.Column) -> F.Column:
        return F.struct(*[
            F.floor(cell / math.prod(sizes[i + 1 :]) % size).cast("int").alias(axis)
            for i, (axis, size) in enumerate(zip(LIMIT_AXES, sizes, strict=True))
        ])

    return F.transform(F.sequence(F.lit(0), F.lit(math.prod(sizes) - 1)), places)


def sum_tighter_cells(cube: DataFrame, sums: tuple[str, ...], by: tuple[str, ...] = ()) -> DataFrame:
    """Turn sums per cell of a whole grid into sums over all companies that pass the cell's limits."""
    for axis, (_, greater_admits_more) in LIMIT_AXES.items():
        others = [a for a in LIMIT_AXES if a != axis]
        order = F.col(axis).asc() if greater_admits_more else F.col(axis).desc()
        w = Window.partitionBy(*by, *others).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        cube = cube.withColumns({s: F.sum(s).over(w) for s in sums})
    return cube


def limits_of_cell() -> list[F.Column]:
    """The limits that a cell's places on the axes stand for."""
    return [_lookup(axis, values).alias(axis) for axis, (values, _) in LIMIT_AXES.items()]


def threshold_sweep(metrics: DataFrame) -> DataFrame:
    """Matches for every grid point of limits, without pairing companies with grid points.

    Each company maps to the cell of the tightest limits it meets.  Counting
    companies per cell is one small aggregate; a grid point's matches are the
    cells that are at least as tight on every axis, summed by cumulative
    windows along each axis of the 500-cell cube.
    """
    axes = list(LIMIT_AXES)
    cells = with_limit_cell(metrics).select(*axes).dropna().groupBy(*axes).agg(F.count(F.lit(1)).alias("n"))
    grid = metrics.sparkSession.range(1).select(F.inline(grid_cells()))
    cube = sum_tighter_cells(grid.join(cells, axes, "left").fillna(0, ["n"]), ("n",))
    return cube.select(*limits_of_cell(), F.col("n").cast("bigint").alias("matches"))


def screen_funnel(metrics: DataFrame, criteria: Criteria = DEFAULT_CRITERIA) -> DataFrame:
    """Companies surviving each successive screen condition; a null metric fails."""
    c = F.col
    conds = [
        ("current", F.lit(True)),
        ("per", c("PER").isNotNull() & (c("PER") > 0) & (c("PER") <= criteria.per_max)),
        ("pbr", c("PBR").isNotNull() & (c("PBR") > 0) & (c("PBR") <= criteria.pbr_max)),
        ("roe", c("ROE").isNotNull() & (c("ROE") >= criteria.roe_min)),
        ("sales_growth", c("Sales_growth").isNotNull() & (c("Sales_growth") >= criteria.sales_growth_min)),
        ("op_growth", c("OP_growth").isNotNull() & (c("OP_growth") >= criteria.op_growth_min)),
    ]
    aggs, running = [], F.lit(True)
    for i, (name, cond) in enumerate(conds):
        running = running & cond
        aggs.append(F.count_distinct(F.when(running, c("Code"))).alias(f"s{i}"))
    wide = metrics.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("stage"), F.col(f"s{i}").alias("companies"))
        for i, (name, _) in enumerate(conds)
    ])).alias("r")
    return wide.select(rows).select(
        F.col("r.step").cast("int").alias("step"), "r.stage", F.col("r.companies").cast("bigint").alias("companies")
    )


def sector_relative_valuation(metrics: DataFrame, master: DataFrame) -> DataFrame:
    """PER and PBR of each company against its sector's median of positive finite values."""
    def positive(col: str) -> F.Column:
        return F.when(is_finite(col) & (F.col(col) > 0), F.col(col))

    m = metrics.select("Code", "PER", "PBR").join(code_sectors(master), "Code", "left")
    med = m.groupBy("SectorName").agg(
        F.median(positive("PER")).alias("per_median"),
        F.median(positive("PBR")).alias("pbr_median"),
    )
    out = m.join(med, m["SectorName"].eqNullSafe(med["SectorName"]), "left").drop(med["SectorName"])

    def rel(value: str, median: str) -> F.Column:
        ok = is_finite(value) & (F.col(value) > 0) & is_finite(median) & (F.col(median) > 0)
        return F.when(ok, F.col(value) / F.col(median))

    return out.select(
        "Code", "SectorName", "PER", "PBR", "per_median", "pbr_median",
        rel("PER", "per_median").alias("per_rel"), rel("PBR", "pbr_median").alias("pbr_rel"),
    )


def screen_failures(metrics: DataFrame, criteria: Criteria = DEFAULT_CRITERIA) -> DataFrame:
    """Per current-window company: which of the screen's conditions it fails.

    ``failed`` lists, in screen order, 'price' (no price on the snapshot day),
    'prior' (no prior-window Sales or OP), 'per', 'pbr', 'roe',
    'sales_growth', 'op_growth'; a null metric fails its condition.
    ``passes`` is true when the list is empty.
    """
    c = F.col
    checks = [
        ("price", c("Price").isNotNull()),
        ("prior", c("Sales_prev").isNotNull() & c("OP_prev").isNotNull()),
        ("per", c("PER").isNotNull() & (c("PER") > 0) & (c("PER") <= criteria.per_max)),
        ("pbr", c("PBR").isNotNull() & (c("PBR") > 0) & (c("PBR") <= criteria.pbr_max)),
        ("roe", c("ROE").isNotNull() & (c("ROE") >= criteria.roe_min)),
        ("sales_growth", c("Sales_growth").isNotNull() & (c("Sales_growth") >= criteria.sales_growth_min)),
        ("op_growth", c("OP_growth").isNotNull() & (c("OP_growth") >= criteria.op_growth_min)),
    ]
    failed = F.filter(
        F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks]), lambda x: x.isNotNull()
    )
    return metrics.select("Code", failed.alias("failed")).withColumn("passes", F.size("failed") == 0)


def snapshot_misses(
    metrics: DataFrame,
    bars: DataFrame,
    as_of: dt.date,
    snapshot_date: dt.date | None,
    windows: ScreenWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Current-window companies without a price on the market-wide snapshot day.

    ``last_bar`` is the company's latest weekday bar in the price search range
    before the snapshot day (null if none): a price the screen does not use,
    because the snapshot day is one date for the whole market.
    """
    missing = metrics.where(F.col("Price").isNull()).select("Code")
    if snapshot_date is None:
        return missing.select("Code", F.lit(None).cast("date").alias("snapshot_date"),
                              F.lit(None).cast("date").alias("last_bar"))
    lo = windows.bounds(as_of)["bars_from"]
    earlier = (
        bars.where((F.col("Date") >= F.lit(lo)) & (F.col("Date") < F.lit(snapshot_date)) & is_weekday("Date"))
        .groupBy("Code").agg(F.max("Date").alias("last_bar"))
    )
    return missing.join(earlier, "Code", "left").select(
        "Code", F.lit(snapshot_date).alias("snapshot_date"), "last_bar"
    )
