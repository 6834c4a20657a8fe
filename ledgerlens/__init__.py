"""Ledger analytics on Spark.

Household ledgers arrive as CSV uploads. This package cleans the raw upload
lines into a typed ledger and answers the questions a personal-finance
dashboard asks -- income and spending trends, year-to-date and month-over-
month comparisons, cash and debt snapshots, rated health ratios, rankings,
merchant search and breakdowns -- for every ledger and every period at once,
as lazy DataFrame operators built on Spark's own functions.

Subpackages:

* ``sources``   -- reading the upload tables and CSV exports.
* ``functions`` -- column expressions (parsing, calendar, text, ratings, formats).
* ``operators`` -- DataFrame -> DataFrame operators (cleaning, views, KPIs ...).
* ``plans``     -- runnable jobs: named queries over a table folder, batch
  cleaning, incremental table maintenance.
* ``streaming`` -- Structured Streaming ingestion of ledger lines.
"""

__version__ = "0.1.0"
