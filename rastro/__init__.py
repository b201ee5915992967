"""Order-tracking and inbound-logistics analytics on Spark.

The package turns raw order manifests, carrier tracking, the hand-kept
collections sheet, air carrier documents and seller invoices into one unified
order-line table, and answers the operational questions on top of it
(lead times, on-time indicators, alert lists, search, paging, export), plus
row-hash change sets for publishing copies and replays of workflow command
logs into current state.

Layout:

* ``sources``   - table readers, the sheet header resolver.
* ``functions`` - column expressions: canonical keys, cell parsers, dates.
* ``operators`` - DataFrame -> DataFrame transformations, one per job step.
* ``plans``     - whole requests: read the tables under a folder, run the
  operators with the request parameters, return one DataFrame.
* ``streaming`` - Structured Streaming forms of the feed jobs and folds.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
