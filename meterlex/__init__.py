"""meterlex: Spark-native taxi-trip reports and corpus word statistics.

Two families of lazy DataFrame jobs live here:

* trips: load monthly trip files, repair inconsistent records, report earnings per
  mile, cancellations and vendor rankings, and repeat the reports under a card
  surcharge (``meterlex.operators.cleaning``, ``meterlex.operators.trip_summary``,
  ``meterlex.plans.trip_reports``);
* text: normalise and split lines, drop stop words, reduce tokens to base words and
  word categories through dictionary tables, and rank frequent words
  (``meterlex.operators.tokens``, ``meterlex.operators.lexicon``,
  ``meterlex.operators.words``).

Every operator takes and returns DataFrames; the caller owns the SparkSession.
Jobs that persist results take an output folder, or use the session's shared
checkpoint folder (``spark.checkpoint.dir``).
"""

__version__ = "0.1.0"
