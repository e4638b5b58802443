"""terrapipe: incremental ELT of daily weather and weekly fuel prices on Spark.

The library turns landed weather API responses and spreadsheet cell rows into
typed bronze tables, upserts them by key, tracks load progress per feed,
deduplicates the weather into a star schema of daily facts with date and
location dimensions, and checks the result for missing, repeated and orphaned
keys.  Every step is a function from DataFrames to a DataFrame, so Catalyst
plans each job as a whole.

Sub-packages:

* ``sources``   -- table scans with declared schemas, sinks, URL fetching and
  XLSX decoding.
* ``functions`` -- column expressions: text normalisation, date and price
  parsing, link extraction.
* ``operators`` -- generic relational building blocks: latest row per key,
  keyed upsert, data-quality checks.
* ``plans``     -- the jobs of the project: weather marts, weather ingestion,
  workbook parsing, price links and load state, price ingestion, reports.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
