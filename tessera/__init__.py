"""tessera: batch analytics on Spark DataFrames, from raw records to evaluated models.

The package is organised by the kind of work a job does:

* ``sources``   -- reading and writing tables (Parquet, CSV, text lines).
* ``functions`` -- column expressions: strict text parsing, word splitting,
  term hashing, one-hot encoding.
* ``operators`` -- DataFrame-to-DataFrame building blocks: joins, cleaning,
  keyed aggregation, profiling, sampling, metrics and model fitting.
* ``plans``     -- the jobs themselves, one module per subject (flights,
  departures, ratings, mail, sms, points, voters, listings).  Every job is a
  function ``job(spark, root)`` that reads its tables below ``root`` and returns
  a DataFrame.
* ``streaming`` -- reserved; every job here is a batch job.
"""

__version__ = "0.1.0"
