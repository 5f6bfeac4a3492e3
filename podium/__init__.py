"""podium: Spark-native analytics for competition results.

The package turns raw tables of football matches, penalty shootouts, tennis
matches and multi-stage cycling races into point-in-time features (Elo
ratings, recent form, career history, pairwise comparisons), splits them for
training, fits and evaluates MLlib tree models, and scores whole tables of
upcoming contests.

Layout:

* ``sources``    declared schemas, readers, validated ingest and model bundles
* ``functions``  column expressions (name cleaning, guarded ratios, rounding)
* ``operators``  ``DataFrame -> DataFrame`` building blocks (dedup, sequences,
                 Elo, rolling form, splits, metrics, profiles, mirroring)
* ``ml``         MLlib fits, importances and scoring helpers
* ``plans``      the named jobs, one function of ``(spark, root)`` each
* ``streaming``  Structured Streaming jobs over the same tables
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
