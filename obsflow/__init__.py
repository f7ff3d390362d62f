"""obsflow: Spark-native matching, cleaning and modelling of depth-profile observations.

The package turns raw instrument tables (incubation production, bottle samples and
pigment text files) into a matched table, cleans it into feature sets, and fits and
compares regression models over repeated holdouts.  Every step is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.

Layout:
  sources/    readers and writers (pigment text, CSV, staged parquet)
  functions/  Column expressions (dates, rounding, depth levels, distributions)
  operators/  DataFrame -> DataFrame building blocks (matching, cleaning, stats, sequences)
  models/     MLlib fitting, holdout splits, evaluation and sequence forecasting
  plans/      end-to-end jobs that read the tables in a data folder
  streaming/  incremental matching of production rows as they arrive
"""

__all__ = ["presets"]
