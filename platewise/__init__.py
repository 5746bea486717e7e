"""platewise: restaurant point-of-sale analytics on Apache Spark.

The library turns landed sales exports (CSV files, a sales message log and
order-value payloads) into a star schema and dashboard-ready summaries:

* ``sources``   read the landing listing, file lines, message log and payloads;
* ``functions`` column expressions (CSV tokenising, trimming, rounding, keys);
* ``operators`` DataFrame-to-DataFrame steps (validation, cleaning, the star
  schema, summaries, rankings, reports, message parsing, payload totals);
* ``plans``     compositions of operators: a fresh build from landing data and
  the incremental hourly warehouse job with its manifest and commit log;
* ``streaming`` Structured Streaming front-ends for new files and messages.
"""

__version__ = "0.1.0"
