"""insolelab: Spark jobs for comparing cohorts of multi-channel foot-sensor recordings.

Subpackages:

* ``sources``   - input tables, cohort folder listings, ``.xlsx`` workbooks, the ORC feature store
* ``operators`` - DataFrame-to-DataFrame steps: validation, cleaning, features, profiles,
  correlations, splits, classifiers, nearest neighbours, evaluation
* ``functions`` - shared column expressions, size checks, exact distributed order statistics
* ``plans``     - jobs taking (spark, data_dir) and the SQL that states their results
* ``streaming`` - Structured Streaming jobs for feature ingest and prediction metrics
"""

__version__ = "0.1.0"
