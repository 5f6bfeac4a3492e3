"""Training frames have few partitions, and the same rows in each however they arrive."""

from __future__ import annotations

from pyspark.sql import functions as F

from podium.ml import fit
from podium.ml.fit import fit_rows


def test_partitions_follow_the_rows(spark, monkeypatch):
    rows = spark.range(900).select("id", (F.col("id") % 7).cast("double").alias("x"))
    frame = fit_rows(rows.repartition(40))
    assert frame.rdd.getNumPartitions() == 1
    assert frame.count() == 900
    frame.unpersist()

    monkeypatch.setattr(fit, "FIT_ROWS", 300)
    one, other = (fit_rows(rows.repartition(n)) for n in (2, 9))
    assert one.rdd.glom().collect() == other.rdd.glom().collect()
    assert one.rdd.getNumPartitions() == 3


def test_large_frames_get_fuller_partitions_before_more_of_them(spark, monkeypatch):
    monkeypatch.setattr(fit, "FIT_ROWS", 10)
    monkeypatch.setattr(fit, "MOST_FIT_ROWS", 50)
    for rows, partitions in ((60, 6), (400, fit.FIT_PARTITIONS), (1000, 20)):
        frame = fit_rows(spark.range(rows))
        assert frame.rdd.getNumPartitions() == partitions
        assert frame.count() == rows
        frame.unpersist()
