"""garpscan: screen listed companies for growth at a reasonable price, on Spark.

The library reduces filed fundamentals to each company's latest reported
figures, compares them with the same window a year earlier, prices them on
one market-wide trading day, and keeps the companies that are cheap
(price/earnings, price/book), profitable (return on equity) and growing
(sales and operating profit).  Everything is expressed as DataFrame plans so
that Spark can distribute the work.

Sub-packages:

* ``functions`` -- column expressions: number parsing, safe ratios, dates, text.
* ``sources``   -- declared-schema table readers, landed API page ingestion, sinks.
* ``operators`` -- reusable DataFrame transformations (windows, reductions, joins).
* ``plans``     -- composed queries and jobs (screen, backtests, audits, reports).
* ``streaming`` -- Structured Streaming versions of the ingestion and curation jobs.
"""

from garpscan.config import Criteria, DEFAULT_CRITERIA, ScreenWindows

__version__ = "0.1.0"

__all__ = ["Criteria", "DEFAULT_CRITERIA", "ScreenWindows", "__version__"]
