"""Learned results checked on held-out rows and on made-up rows with a known answer."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from panelflow.operators import estimation
from panelflow.sources.tables import read_table


def _median_abs_pct_error(df, estimate: str, truth: str) -> float:
    err = F.abs(F.col(estimate) - F.col(truth)) / F.col(truth)
    return df.select(F.percentile_approx(err, 0.5, 10000)).first()[0]


def test_imputation_beats_one_global_density_on_held_out_rows(spark, sf001):
    rows = estimation.prepare_rows(read_table(spark, sf001, "customs_line"))
    known = rows.where((F.col("net_kg") > 0) & (F.col("volume_m3") > 0))
    train, test = known.randomSplit([0.8, 0.2], seed=11)
    densities = estimation.learn_densities(train)
    estimated = estimation.estimate_volume(test.withColumnRenamed("volume_m3", "truth"), densities)
    model_error = _median_abs_pct_error(estimated, "estimated_m3", "truth")
    overall = densities.where(F.col("level") == "all").first()["density_kg_m3"]
    baseline = test.withColumn("guess", F.col("net_kg") / F.lit(overall))
    baseline_error = _median_abs_pct_error(baseline, "guess", "volume_m3")
    assert estimated.where(F.col("estimated_m3").isNull()).count() == 0
    assert model_error <= baseline_error * 1.05 + 1e-9
    assert model_error < 0.25


def test_imputation_draws_densities_towards_the_coarser_level(spark):
    # Made-up declarations: family A boards of 10 mm weigh 500 kg/m3, of 20 mm 700 kg/m3.
    rows = [("A", "TABLA 10MM X 2", "1000", "2"), ("A", "TABLA 20MM X 2", "1400", "2")] * 6
    rows += [("B", "OTRO", "900", "1")] * 6
    rows += [("A", "TABLA 10MM X 2", "500", None), ("A", "TABLA 30MM X 2", "600", None),
             ("C", "NADA", "636", None), ("A", "TABLA 10MM X 2", None, None)]
    df = spark.createDataFrame(
        [(1, "202401", f, d, kg, m3, None, None) for f, d, kg, m3 in rows],
        "declaration_id bigint, month string, family string, description string, net_kg string, "
        "volume_m3 string, quantity string, fob_usd string",
    )
    prepared = estimation.prepare_rows(df)
    out = estimation.estimate_volume(
        prepared.where(F.col("volume_m3").isNull()), estimation.learn_densities(prepared)
    ).collect()
    got = sorted(((r["family"], r["description"], r["estimated_m3"], r["method"]) for r in out), key=str)
    family = (12 * 500 + 700) / 13  # twelve rows of 500 kg/m3 at the middle, 700 overall
    board = (6 * 500 + family) / 7
    assert got == sorted([
        ("A", "TABLA 10MM X 2", round(500 / board, 3), "DENSIDAD_FAMILIA_ESPESOR"),
        ("A", "TABLA 30MM X 2", round(600 / family, 3), "DENSIDAD_FAMILIA"),
        ("C", "NADA", round(636 / 700, 3), "DENSIDAD_GLOBAL"),
        ("A", "TABLA 10MM X 2", None, "SIN_PESO"),
    ], key=str)
