"""MLlib model fitting, importances, scoring helpers and saved model bundles.

Training tables are feature columns plus a label.  Fits use Spark MLlib tree
ensembles, which train distributed (per-level histogram aggregation across
partitions), and scoring is a ``transform`` over any number of rows.  A model
bundle is a folder on the shared work storage holding the fitted model, the
ordered feature list and any small tables that belong to it (encoders, scaler
parameters, metrics), all written with Spark so that any executor can read
them.
"""

from podium.ml.bundle import bundle_exists, bundle_path, load_model, load_table, save_model
from podium.ml.fit import (
    assemble,
    fit_rows,
    importance_table,
    positive_probability,
    training_frame,
)

__all__ = [
    "assemble",
    "bundle_exists",
    "bundle_path",
    "fit_rows",
    "importance_table",
    "load_model",
    "load_table",
    "positive_probability",
    "save_model",
    "training_frame",
]
