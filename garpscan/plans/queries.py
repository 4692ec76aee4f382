"""Table-level entry points: read the inputs under a data folder and run one query.

Each function takes ``(spark, data_dir)`` plus optional parameters and returns
a lazy DataFrame (jobs that must write or check inputs run those steps
first).  ``data_dir`` holds one parquet file or folder per table, named
``<table>.parquet``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garpscan.config import DEFAULT_AS_OF, DEFAULT_CRITERIA, DEFAULT_LANDED_AS_OF, Criteria
from garpscan.functions.text import DEFAULT_LABELS, DigestLabels
from garpscan.operators.names import company_names as _company_names
from garpscan.operators.snapshot import snapshot_day
from garpscan.plans import (
    analytics,
    audits,
    backtest,
    dossiers,
    filings,
    fiscal,
    jobs,
    landing,
    master_history as master_versions,
    models,
    point_in_time,
    portfolio,
    reconciliation,
    report,
    studies,
    tuning,
)
from garpscan.plans import screen as screen_plan
from garpscan.session import job_dir
from garpscan.sources import pages
from garpscan.sources.sinks import write_results
from garpscan.sources.tables import Tables, table_path
from garpscan.streaming import jobs as streams


def screen(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
           criteria: Criteria = DEFAULT_CRITERIA) -> DataFrame:
    """Companies that pass the five-limit screen at ``as_of``."""
    t = Tables(spark, data_dir)
    return screen_plan.screen(t.fin_summary, t.daily_bars, t.listed_info, as_of, criteria)


def screen_forecast_growth(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                           criteria: Criteria = DEFAULT_CRITERIA) -> DataFrame:
    """The screen with growth from current forecasts (FSales, FOP) against prior actuals."""
    t = Tables(spark, data_dir)
    return screen_plan.screen(t.fin_summary, t.daily_bars, t.listed_info, as_of, criteria,
                              growth_from=("FSales", "FOP"))


def company_metrics(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Unfiltered metrics of every company filing in the current window."""
    t = Tables(spark, data_dir)
    return screen_plan.company_metrics(t.fin_summary, t.daily_bars, as_of)


def valuation_ratios(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """PER, PBR and ROE per company at ``as_of``."""
    t = Tables(spark, data_dir)
    return screen_plan.valuation_ratios(t.fin_summary, t.daily_bars, as_of)


def yoy_growth(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Year-on-year sales and operating-profit growth per company."""
    t = Tables(spark, data_dir)
    return screen_plan.yoy_growth(t.fin_summary, as_of)


def latest_filed_values(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Latest reported value of each measure per company in the current window."""
    t = Tables(spark, data_dir)
    return filings.current_latest_values(t.fin_summary, as_of)


def disclosure_window(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Filing rows of the current and year-earlier windows, tagged by period."""
    t = Tables(spark, data_dir)
    return filings.window_rows(t.fin_summary, as_of)


def price_snapshot(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every company's close on the screen's market-wide price day."""
    t = Tables(spark, data_dir)
    return filings.price_snapshot(t.daily_bars, as_of)


def company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master names for every filing company, as the screen attaches them."""
    t = Tables(spark, data_dir)
    return _company_names(t.fin_summary, t.listed_info)


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every filing with Sales, OP, EPS and BPS parsed to numbers."""
    t = Tables(spark, data_dir)
    return filings.coerce_measures(t.fin_summary)


def screen_digest(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                  labels: DigestLabels = DEFAULT_LABELS) -> DataFrame:
    """The one-message digest of the screen at ``as_of``."""
    return report.digest(screen(spark, data_dir, as_of), labels=labels)


def format_entries(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The two digest lines of each screened company."""
    return report.format_entries(screen(spark, data_dir, as_of))


ALL = {
    "screen": screen,
    "screen_forecast_growth": screen_forecast_growth,
    "company_metrics": company_metrics,
    "valuation_ratios": valuation_ratios,
    "yoy_growth": yoy_growth,
    "latest_filed_values": latest_filed_values,
    "disclosure_window": disclosure_window,
    "price_snapshot": price_snapshot,
    "company_names": company_names,
    "coerce_measures": coerce_measures,
    "screen_digest": screen_digest,
    "format_entries": format_entries,
}


# --- landed API pages -------------------------------------------------------

def unpack_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed page's records, whatever the fetch's outcome."""
    return pages.unpack_pages(Tables(spark, data_dir).api_responses)


def complete_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every landed fetch and which one is accepted per endpoint and day."""
    return landing.complete_chains(Tables(spark, data_dir).api_responses)


def landed_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered per endpoint and day by the accepted fetch."""
    return landing.landed_batch_counts(Tables(spark, data_dir).api_responses)


def land_disclosure_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Disclosure rows of accepted filing fetches, written by request day with a quarantine of rejected pages."""
    out_dir = out_dir or job_dir(spark, "land_disclosure_pages", data_dir)
    return landing.land_pages(Tables(spark, data_dir).api_responses, pages.FINS_ENDPOINT, out_dir)


def land_bar_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bar rows of accepted price fetches, written by request day with a quarantine of rejected pages."""
    out_dir = out_dir or job_dir(spark, "land_bar_pages", data_dir)
    return landing.land_pages(Tables(spark, data_dir).api_responses, pages.BARS_ENDPOINT, out_dir)


def land_master_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the company master from the accepted master fetch; fails when none is complete."""
    master = landing.master_records(Tables(spark, data_dir).api_responses)
    path = f"{out_dir or job_dir(spark, 'land_master_pages', data_dir)}/master"
    master.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def master_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the dated history of the company master from all its landed fetches."""
    t = Tables(spark, data_dir)
    history = master_versions.master_history([t.master_responses, t.api_responses])
    path = f"{out_dir or job_dir(spark, 'master_history', data_dir)}/master_history"
    history.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stale_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted bar pages whose records describe another day than requested."""
    return landing.stale_pages(Tables(spark, data_dir).api_responses)


def fetch_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch outcomes and unrecovered days per endpoint and month."""
    return landing.fetch_failure_summary(Tables(spark, data_dir).api_responses)


def fetch_plan_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each screening run needs fetched that lack a complete landing."""
    t = Tables(spark, data_dir)
    return landing.fetch_plan_gaps(t.screen_runs, t.api_responses)


def union_disclosure_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat-table and landed-page filings as one bag of rows."""
    t = Tables(spark, data_dir)
    return landing.union_disclosure_sources(t.fin_summary, landing.disclosure_records(t.api_responses))


def screen_from_landed_pages(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_LANDED_AS_OF,
                             criteria: Criteria = DEFAULT_CRITERIA, out_dir: str | None = None) -> DataFrame:
    """The whole screen from raw landed pages: accept, unpack, screen, then write result, digest and counts."""
    fins, bars, master = landing.landed_inputs(Tables(spark, data_dir).api_responses, as_of)
    out_dir = out_dir or job_dir(spark, "screen_from_landed_pages", data_dir)
    return jobs.weekday_run(fins, bars, master, as_of, out_dir, criteria)


ALL.update({
    "unpack_pages": unpack_pages,
    "complete_chains": complete_chains,
    "landed_batch_counts": landed_batch_counts,
    "land_disclosure_pages": land_disclosure_pages,
    "land_bar_pages": land_bar_pages,
    "land_master_pages": land_master_pages,
    "master_history": master_history,
    "stale_pages": stale_pages,
    "fetch_failure_summary": fetch_failure_summary,
    "fetch_plan_gaps": fetch_plan_gaps,
    "union_disclosure_sources": union_disclosure_sources,
    "screen_from_landed_pages": screen_from_landed_pages,
})


# --- feed audits and curated tables -----------------------------------------


def quarantine_unparsable_measures(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantine of filing measures whose text is present but not a number."""
    bad = audits.quarantine_unparsable_measures(Tables(spark, data_dir).fin_summary)
    path = f"{out_dir or job_dir(spark, 'quarantine_unparsable_measures', data_dir)}/measure_quarantine"
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def measure_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each filing measure is missing, blank, NaN, parsed or other."""
    return audits.measure_quality_report(Tables(spark, data_dir).fin_summary)


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes missing from the filings, the bars or the master."""
    t = Tables(spark, data_dir)
    return audits.orphan_codes(t.fin_summary, t.daily_bars, t.listed_info)


def master_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes delivered more than once in the company master."""
    return audits.master_duplicates(Tables(spark, data_dir).listed_info)


def curate_daily_bars(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One typed bar per company and day, written partitioned by Date."""
    curated = audits.curate_daily_bars(Tables(spark, data_dir).daily_bars)
    path = f"{out_dir or job_dir(spark, 'curate_daily_bars', data_dir)}/curated_bars"
    curated.repartition("Date").write.mode("overwrite").partitionBy("Date").parquet(path)
    return spark.read.parquet(path).select(*curated.columns)


def curate_fin_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed filings, one per seq, and a quarantine of rows without a code."""
    typed, quarantine = audits.curate_fin_summary(Tables(spark, data_dir).fin_summary)
    out_dir = out_dir or job_dir(spark, "curate_fin_summary", data_dir)
    typed.write.mode("overwrite").parquet(f"{out_dir}/filings")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/filings_quarantine")
    return spark.read.parquet(f"{out_dir}/filings")


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars delivered more than once, and whether their closes conflict."""
    return audits.duplicate_deliveries(Tables(spark, data_dir).daily_bars)


def stale_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days when the price feed re-served an old trading day."""
    return audits.stale_deliveries(Tables(spark, data_dir).daily_bars)


def late_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings that arrived after later-dated filings of the same company."""
    return audits.late_filings(Tables(spark, data_dir).fin_summary)


def weekend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filing and bar rows dated on weekends."""
    t = Tables(spark, data_dir)
    return audits.weekend_rows(t.fin_summary, t.daily_bars)


def filing_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings per disclosure day and document type."""
    return audits.filing_calendar(Tables(spark, data_dir).fin_summary)


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies with a usable close per trading day."""
    return audits.price_coverage(Tables(spark, data_dir).daily_bars)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close daily returns per company."""
    return audits.daily_returns(Tables(spark, data_dir).daily_bars)


def approx_top_filing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest disclosure days."""
    return audits.top_filing_days(Tables(spark, data_dir).fin_summary)


def approx_distinct_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct filing companies per month."""
    return audits.distinct_filers(Tables(spark, data_dir).fin_summary)


ALL.update({
    "quarantine_unparsable_measures": quarantine_unparsable_measures,
    "measure_quality_report": measure_quality_report,
    "orphan_codes": orphan_codes,
    "master_duplicates": master_duplicates,
    "curate_daily_bars": curate_daily_bars,
    "curate_fin_summary": curate_fin_summary,
    "duplicate_deliveries": duplicate_deliveries,
    "stale_deliveries": stale_deliveries,
    "late_filings": late_filings,
    "weekend_rows": weekend_rows,
    "filing_calendar": filing_calendar,
    "price_coverage": price_coverage,
    "daily_returns": daily_returns,
    "approx_top_filing_days": approx_top_filing_days,
    "approx_distinct_filers": approx_distinct_filers,
})


# --- many runs at once -------------------------------------------------------


def _runset(spark: SparkSession, data_dir: str) -> tuple[Tables, backtest.RunSet]:
    t = Tables(spark, data_dir)
    return t, backtest.RunSet(t.fin_summary, t.daily_bars, t.screen_runs)


def run_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date ranges and request keys of every screening run."""
    return backtest.run_windows(Tables(spark, data_dir).screen_runs)


def screen_input_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which runs have an empty current window, prior window or price snapshot."""
    _, rs = _runset(spark, data_dir)
    return rs.inputs().select("run_id", "now_rows", "prev_rows", "snapshot_date", "snapshot_rows", "ok")


def backtest_screen_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every run's matches with its own as_of and limits; runs written before are not made again."""
    t = Tables(spark, data_dir)
    out_dir = out_dir or job_dir(spark, "backtest_screen_runs", data_dir)
    return jobs.backtest_to(t.fin_summary, t.daily_bars, t.listed_info, t.screen_runs, out_dir)


def digest_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The digest each run would have sent."""
    t, rs = _runset(spark, data_dir)
    matches, _ = backtest.backtest_runset(rs, t.listed_info)
    return backtest.digests(matches, rs.inputs())


def backtest_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches per run, and whether the run had its inputs."""
    t, rs = _runset(spark, data_dir)
    matches, _ = backtest.backtest_runset(rs, t.listed_info)
    return backtest.match_counts(matches, t.screen_runs, rs.inputs())


def metrics_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write unfiltered company metrics at every run whose current window and snapshot have rows."""
    t = Tables(spark, data_dir)
    out_dir = out_dir or job_dir(spark, "metrics_history", data_dir)
    return jobs.metrics_history_to(t.fin_summary, t.daily_bars, t.screen_runs, out_dir)


ALL.update({
    "run_windows": run_windows,
    "screen_input_checks": screen_input_checks,
    "backtest_screen_runs": backtest_screen_runs,
    "digest_per_run": digest_per_run,
    "backtest_match_counts": backtest_match_counts,
    "metrics_history": metrics_history,
})


# --- analyses on screen results ---------------------------------------------


def _default_backtest(spark: SparkSession, data_dir: str):
    t, rs = _runset(spark, data_dir)
    matches, _ = backtest.backtest_runset(rs, t.listed_info)
    ordered = analytics.default_runs_that_ran(t.screen_runs, rs.inputs())
    return t, rs, matches, ordered


def match_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies entering or leaving the default screen between consecutive default runs."""
    _, _, matches, ordered = _default_backtest(spark, data_dir)
    return analytics.match_changes(matches, ordered)


def match_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's longest streak of consecutive matching default runs."""
    _, _, matches, ordered = _default_backtest(spark, data_dir)
    return analytics.match_streaks(matches, ordered)


def matches_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching companies per run and sector."""
    t = Tables(spark, data_dir)
    matches, _ = backtest.backtest(t.fin_summary, t.daily_bars, t.listed_info, t.screen_runs)
    return analytics.matches_by_sector(matches, t.listed_info)


def digest_history(spark: SparkSession, data_dir: str, labels: DigestLabels = DEFAULT_LABELS) -> DataFrame:
    """The digests of all default runs, with the companies that entered or left since the run before."""
    _, rs, matches, ordered = _default_backtest(spark, data_dir)
    return analytics.digest_history(matches, ordered, rs.inputs(), labels)


def screen_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of always holding the latest default run's matches, against the whole market."""
    t, _, matches, ordered = _default_backtest(spark, data_dir)
    return portfolio.screen_portfolio(matches, ordered, t.daily_bars)


def forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return of each default-run match over the next 20 market days."""
    t, rs, matches, ordered = _default_backtest(spark, data_dir)
    # Every snapshot day lies inside the run set's date span.
    return analytics.forward_returns(matches, ordered, t.daily_bars, since=rs.span[0])


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate PER, PBR and ROE percentiles at each default run."""
    t, rs = _runset(spark, data_dir)
    runs = t.screen_runs.where(F.col("label") == "default").select("run_id", "as_of")
    metrics = F.broadcast(runs).join(rs.metrics(), "as_of")
    return analytics.metric_quantiles(metrics)


def threshold_sweep(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Matches at ``as_of`` for every point of a grid of limits."""
    return analytics.threshold_sweep(company_metrics(spark, data_dir, as_of))


def screen_funnel(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Companies surviving each successive screen condition at ``as_of``."""
    return analytics.screen_funnel(company_metrics(spark, data_dir, as_of))


def sector_relative_valuation(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """PER and PBR of each company against its sector median at ``as_of``."""
    t = Tables(spark, data_dir)
    return analytics.sector_relative_valuation(company_metrics(spark, data_dir, as_of), t.listed_info)


def window_counts(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Row counts a screen logs: window rows and companies, snapshot rows, matches."""
    t = Tables(spark, data_dir)
    return screen_plan.window_counts(t.fin_summary, t.daily_bars, t.listed_info, as_of)


ALL.update({
    "match_changes": match_changes,
    "match_streaks": match_streaks,
    "digest_history": digest_history,
    "screen_portfolio": screen_portfolio,
    "matches_by_sector": matches_by_sector,
    "forward_returns": forward_returns,
    "approx_metric_quantiles": approx_metric_quantiles,
    "threshold_sweep": threshold_sweep,
    "screen_funnel": screen_funnel,
    "sector_relative_valuation": sector_relative_valuation,
    "window_counts": window_counts,
})


# --- streaming jobs ----------------------------------------------------------


def stream_latest_filed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest values per company maintained from a stream of filings."""
    src = table_path(data_dir, "fin_summary")
    return streams.stream_latest_filed_values(spark, src, job_dir(spark, "stream_latest_filed_values", src))


def stream_curated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated one-bar-per-day table maintained from a stream of deliveries."""
    src = table_path(data_dir, "daily_bars")
    return streams.stream_curated_bars(spark, src, job_dir(spark, "stream_curated_bars", src))


def stream_land_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The disclosure table maintained from a stream of landed pages (the bar table too)."""
    src = table_path(data_dir, "api_responses")
    disclosures, _bars = streams.stream_land_pages(spark, src, job_dir(spark, "stream_land_pages", src))
    return disclosures


def stream_fetch_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch outcome counts per endpoint and month, updated as pages land."""
    src = table_path(data_dir, "api_responses")
    return streams.stream_fetch_monitor(spark, src, job_dir(spark, "stream_fetch_monitor", src))


def stream_screen_on_arrival(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The screen at a fixed ``as_of``, re-run as filings and bars arrive."""
    fin_src, bars_src = table_path(data_dir, "fin_summary"), table_path(data_dir, "daily_bars")
    work = job_dir(spark, "stream_screen_on_arrival", fin_src, bars_src, as_of.isoformat())
    master = Tables(spark, data_dir).listed_info
    return streams.stream_screen_on_arrival(spark, fin_src, bars_src, master, as_of, work)


ALL.update({
    "stream_latest_filed_values": stream_latest_filed_values,
    "stream_curated_bars": stream_curated_bars,
    "stream_land_pages": stream_land_pages,
    "stream_fetch_monitor": stream_fetch_monitor,
    "stream_screen_on_arrival": stream_screen_on_arrival,
})


# --- jobs that write ----------------------------------------------------------


def screen_weekday_run(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """The weekday job: screen, then write the result, digest and counts for ``as_of``."""
    t = Tables(spark, data_dir)
    out_dir = out_dir or job_dir(spark, "screen_weekday_run", data_dir)
    return jobs.weekday_run(t.fin_summary, t.daily_bars, t.listed_info, as_of, out_dir)


def merge_landed_days(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The bar table kept current from landed pages in monthly increments of arrival."""
    src = table_path(data_dir, "api_responses")
    work = work or job_dir(spark, "merge_landed_days", src)
    return jobs.merge_landed_days(spark, Tables(spark, data_dir).api_responses, work)


ALL.update({
    "screen_weekday_run": screen_weekday_run,
    "merge_landed_days": merge_landed_days,
})


# --- learned views ------------------------------------------------------------


def peer_clusters(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Peer clusters of the companies filing at ``as_of`` by their metrics."""
    return models.peer_clusters(company_metrics(spark, data_dir, as_of))


def peer_relative_screen(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Companies that are cheap, profitable and growing for their peer cluster."""
    return models.peer_relative_screen(company_metrics(spark, data_dir, as_of), Tables(spark, data_dir).listed_info)


#: The models learn from what followed a year after earlier filings, so they need a late date.
DEFAULT_MODEL_AS_OF = dt.date(2025, 3, 4)


def growth_persistence_model(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_MODEL_AS_OF
) -> DataFrame:
    """Chance that today's growing companies still grow 10% a year later."""
    return models.growth_persistence(Tables(spark, data_dir).fin_summary, yoy_growth(spark, data_dir, as_of), as_of)


def screen_pass_model(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_MODEL_AS_OF) -> DataFrame:
    """Chance that each company passes the default screen a year after ``as_of``."""
    t = Tables(spark, data_dir)
    return models.screen_pass_chance(t.fin_summary, t.daily_bars, company_metrics(spark, data_dir, as_of), as_of)


ALL.update({
    "peer_clusters": peer_clusters,
    "peer_relative_screen": peer_relative_screen,
    "growth_persistence_model": growth_persistence_model,
    "screen_pass_model": screen_pass_model,
})


def point_in_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run replayed from the pages that had landed by its as_of."""
    t = Tables(spark, data_dir)
    matches, _ = point_in_time.point_in_time_backtest(t.api_responses, t.screen_runs)
    return matches


ALL.update({
    "point_in_time_backtest": point_in_time_backtest,
})


# --- added analyses -------------------------------------------------------------


def screen_failures(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Which screen conditions each current-window company fails at ``as_of``."""
    return analytics.screen_failures(company_metrics(spark, data_dir, as_of))


def snapshot_misses(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Current-window companies left without a price by the market-wide snapshot day."""
    t = Tables(spark, data_dir)
    day = snapshot_day(t.daily_bars, as_of)
    metrics = screen_plan.company_metrics(t.fin_summary, t.daily_bars, as_of, snapshot_date=day)
    return analytics.snapshot_misses(metrics, t.daily_bars, as_of, day)


ALL.update({
    "screen_failures": screen_failures,
    "snapshot_misses": snapshot_misses,
})


# --- by fiscal period -------------------------------------------------------------


def trailing_twelve_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-quarter and trailing-twelve-month figures from year-to-date filings."""
    return fiscal.trailing_twelve_months(Tables(spark, data_dir).fin_summary)


def forecast_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each company's full-year forecasts were from what it later reported."""
    return fiscal.forecast_track_record(Tables(spark, data_dir).fin_summary)


def screen_with_fiscal_alignment(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                                 criteria: Criteria = DEFAULT_CRITERIA) -> DataFrame:
    """The screen with growth between the same fiscal period of two successive years."""
    t = Tables(spark, data_dir)
    return fiscal.screen_with_fiscal_alignment(t.fin_summary, t.daily_bars, t.listed_info, as_of, criteria)


ALL.update({
    "trailing_twelve_months": trailing_twelve_months,
    "forecast_track_record": forecast_track_record,
    "screen_with_fiscal_alignment": screen_with_fiscal_alignment,
})


# --- reconciliation and studies -----------------------------------------------------

#: Pages landed from here on count as news to past runs.
DEFAULT_SINCE = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def feed_reconciliation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare the flat filing and price tables with the landed pages, day by day."""
    t = Tables(spark, data_dir)
    out_dir = out_dir or job_dir(spark, "feed_reconciliation", data_dir)
    return reconciliation.feed_reconciliation(t.fin_summary, t.daily_bars, t.api_responses, out_dir)


def affected_runs(spark: SparkSession, data_dir: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Past runs whose inputs were changed by pages landed since."""
    t = Tables(spark, data_dir)
    return reconciliation.affected_runs(t.screen_runs, t.api_responses, since)


def correct_past_runs(spark: SparkSession, data_dir: str, since: dt.datetime = DEFAULT_SINCE,
                      out_dir: str | None = None) -> DataFrame:
    """Screen affected past runs again and show their matches before and after the newly landed pages."""
    t = Tables(spark, data_dir)
    out_dir = out_dir or job_dir(spark, "correct_past_runs", data_dir)
    return reconciliation.correct_past_runs(t.screen_runs, t.api_responses, since, out_dir)


def walk_forward_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month, the limits that earned most in earlier runs, measured on that month's runs."""
    t = Tables(spark, data_dir)
    return tuning.walk_forward_limits(t.fin_summary, t.daily_bars, t.screen_runs)


def delay_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each default run's matches in delayed data against those in data up to its own date."""
    t = Tables(spark, data_dir)
    return studies.delay_cost(t.fin_summary, t.daily_bars, t.screen_runs)


def metric_return_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later returns of companies with low and high values of each of the screen's metrics."""
    t = Tables(spark, data_dir)
    return studies.metric_return_study(t.fin_summary, t.daily_bars, t.screen_runs)


def company_dossiers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one JSON document per company with its names, filings, last price and past matches."""
    t, _, matches, ordered = _default_backtest(spark, data_dir)
    documents = dossiers.company_dossiers(t.fin_summary, t.daily_bars, t.listed_info, matches, ordered)
    path = f"{out_dir or job_dir(spark, 'company_dossiers', data_dir)}/dossiers"
    write_results(documents, path, "json")
    return spark.read.schema(documents.schema).json(path)


ALL.update({
    "feed_reconciliation": feed_reconciliation,
    "affected_runs": affected_runs,
    "correct_past_runs": correct_past_runs,
    "walk_forward_limits": walk_forward_limits,
    "delay_cost": delay_cost,
    "metric_return_study": metric_return_study,
    "company_dossiers": company_dossiers,
})
