"""Model bundles: fitted models and their small companion tables in one folder.

Bundles lie below the shared work folder, keyed by the raw tables that they were
fitted on: a changed delivery has none until a model is fitted to it.  Every fit
writes a folder of its own, which readers see once it is whole.  Loading a bundle
that was never saved raises ``FileNotFoundError`` instead of silently refitting.
"""

from __future__ import annotations

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession

from podium.session import dataset_key, work_dir
from podium.sources.derived import input_fingerprint, path_exists, publish, published
from podium.sources.schemas import SCHEMAS
from podium.sources.tables import table_path


def _place(spark: SparkSession, root: str, name: str) -> str:
    delivery = input_fingerprint(spark, [table_path(root, table) for table in SCHEMAS])
    return work_dir(spark, "models", dataset_key(root), name, delivery)


def bundle_exists(spark: SparkSession, root: str, name: str) -> bool:
    return published(spark, _place(spark, root, name)) is not None


def bundle_path(spark: SparkSession, root: str, name: str) -> str:
    """The folder of the last saved bundle; FileNotFoundError when absent."""
    path = published(spark, _place(spark, root, name))
    if path is None:
        raise FileNotFoundError(f"model bundle {name!r} has not been saved for {root}")
    return path


def save_model(spark: SparkSession, root: str, name: str, model: MLWritable | None, features: list[str],
               tables: dict[str, DataFrame] | None = None, more_models: dict[str, MLWritable] | None = None) -> str:
    """Write models, ordered feature list and companion tables to a new folder, then make it the current bundle.

    A model that consists of tables only is given as None.
    """
    def write(path: str) -> None:
        for key, part in {"model": model, **(more_models or {})}.items():
            if part is not None:
                part.write().save(f"{path}/{key}")
        feats = spark.createDataFrame([(i, f) for i, f in enumerate(features)], "position int, feature string")
        feats.coalesce(1).write.parquet(f"{path}/features")
        for key, df in (tables or {}).items():
            df.write.parquet(f"{path}/{key}")

    return publish(spark, _place(spark, root, name), write)


def load_model(spark: SparkSession, root: str, name: str, reader: type[MLReadable]):
    """(model, ordered features) of a saved bundle; FileNotFoundError when absent."""
    path = bundle_path(spark, root, name)
    rows = spark.read.parquet(f"{path}/features").orderBy("position").collect()
    return reader.load(f"{path}/model"), [r["feature"] for r in rows]


def load_table(spark: SparkSession, root: str, name: str, key: str) -> DataFrame:
    path = f"{bundle_path(spark, root, name)}/{key}"
    if not path_exists(spark, path):
        raise FileNotFoundError(f"table {key!r} of model bundle {name!r} is missing for {root}")
    return spark.read.parquet(path)
