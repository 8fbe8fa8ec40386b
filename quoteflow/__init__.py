"""quoteflow: market price histories and report requests as Spark DataFrame jobs.

The package turns landed daily bars, intraday trades and typed report requests into
aligned price panels, daily percent returns, chart data and addressed report messages,
for any number of instruments and requests, using built-in DataFrame and Structured
Streaming operations.

Layout:

- ``sources``: declared-schema readers for the landed tables, CSV panel exchange, and
  the sinks (chart records, report outbox, keyed tables).
- ``functions``: column expressions (date parsing, calendar spans, percent labels).
- ``operators``: DataFrame-in, DataFrame-out operators that compose with ``df.transform``.
- ``plans``: ready-made jobs of ``(spark, tables_dir)`` that read the tables and run one
  operator chain each, plus reference SQL used by the tests.
- ``streaming``: Structured Streaming versions of the request and trade-feed jobs.
"""

__version__ = "0.1.0"
