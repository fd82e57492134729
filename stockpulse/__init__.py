"""stockpulse: daily market data and company news as Spark DataFrame jobs.

The package turns vendor bar files, trade prints and saved news-service
responses into one long table keyed by ``(symbol, date)``: typed bars, daily
returns, rolling correlation and beta against market and sector funds, news
sentiment, lagged model features, and boosted-tree models of next-day price
direction with their metrics and attributions.

Layout:

* ``functions`` - column expressions (cell parsing, dates, article text).
* ``sources``   - table readers, raw-line parsing, news flattening, sinks.
* ``operators`` - DataFrame to DataFrame building blocks (windows, joins,
  splits, metrics, models, attributions).
* ``plans``     - end-to-end jobs that read a folder of tables.
* ``streaming`` - Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
