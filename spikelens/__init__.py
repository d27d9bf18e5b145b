"""spikelens: find, explain and classify sharp moves in daily series, on Spark.

The library turns raw inputs -- fetched series documents, raw news-event lines
and zipped daily event archives -- into an aligned daily panel, a daily news
signal and a labelled feature table, and trains, evaluates and applies
random-forest classifiers of the daily move (plunge, sideways, spike).

Every step is a DataFrame operator built from Spark SQL and Spark ML
built-ins; only zip decoding runs Python on executors.

Sub-packages:

* ``functions``  -- column expressions (field extraction, strict date parsing,
  move labels, log-line rendering).
* ``sources``    -- readers with declared schemas, archive decoding and the
  stores the jobs write (panel, dataset, event store, observation store,
  prediction log, quarantine).
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``plans``      -- end-to-end jobs; each public job takes
  ``(spark, tables_dir)`` and returns a DataFrame.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.1"
