"""shelfspark: book-review analytics and prediction jobs on Apache Spark.

The package turns a raw ratings log, raw review lines and files of pairs to
score into three predictions -- will a reader read a book, what rating will
they give it, which genre is a review about -- together with the cleaning,
statistics, text features, baselines, data splits and metrics around them.

Layout:

* ``sources``   -- readers, validation and writers for the raw inputs/outputs.
* ``functions`` -- Column-level expressions (text cleaning, keyword rules, ...).
* ``operators`` -- DataFrame -> DataFrame building blocks and MLlib fits.
* ``plans``     -- whole jobs that read a data folder and return results.
* ``streaming`` -- Structured Streaming ingest and incremental aggregates.
"""

__version__ = "0.1.0"
