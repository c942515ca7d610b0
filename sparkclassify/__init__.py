"""Classification analytics on Spark.

Reads awkward CSV and raw text lines, profiles and cleans missing data, turns
text, categories and numbers into features, trains logistic-regression,
decision-tree, random-forest and multi-label text models, and reports scores,
metrics and feature rankings as DataFrames.

Sub-packages:

* ``sources``   -- table loading, CSV readers, raw-line parsing, staging to Parquet
* ``functions`` -- column expressions: missing-value tests, keyed hashes, tokens, vectors
* ``operators`` -- DataFrame -> DataFrame steps: cleaning, profiling, sampling,
  metrics, feature encoding and model fitting
* ``plans``     -- end-to-end jobs over a folder of input tables
* ``streaming`` -- the comment queue read as a stream, with restartable sinks
"""

__version__ = "0.1.0"
