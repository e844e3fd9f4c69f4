"""Whitening against a direct eigendecomposition of the covariance matrix."""

import numpy as np

from viaduct.llm import whitening

SCHEMA = "vec_id long, vector array<long>, n string"


def whitened(spark, rows, **options):
    found = whitening.whiten(spark.createDataFrame([(i, v, "extra") for i, v in rows], SCHEMA), **options)
    return found.orderBy("vec_id", "component").toPandas()


def test_components_are_those_of_the_covariance(spark):
    random = np.random.default_rng(3)
    x = (random.normal(size=(500, 8)) @ random.normal(size=(8, 8)) * 40).astype(int) + 1_000_000
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    found = whitened(spark, [*rows, (900, None), (901, [1, None] * 4), (902, [5])], components=5)
    assert len(found) == 500 * 5 and set(found["n"]) == {500}
    scaled = 500 * x - x.sum(axis=0)
    assert (found["deviation"].to_numpy().reshape(500, 5) == (scaled**2).sum(axis=1)[:, None]).all()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (scaled / 500) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.abs(np.abs(found["whitened"].to_numpy().reshape(500, 5)) - np.abs(expected)).max() < 1e-9
    assert np.allclose(found["explained"][:5], values[::-1][:5] / values.sum()) and found["identity_error"].max() < 1e-9


def test_dependent_dimensions_give_no_component(spark):
    rows = [(i, [a, 2 * a, b, 7]) for i, (a, b) in enumerate(np.random.default_rng(4).integers(-99, 99, (60, 2)).tolist())]
    found = whitened(spark, rows * 2)
    assert set(found["component"]) == {1, 2} and len(found) == 240 and found["identity_error"].max() < 1e-6


def test_without_variance_there_are_no_rows(spark):
    assert whitened(spark, []).empty
    assert whitened(spark, [(1, [3, 4])]).empty
    assert whitened(spark, [(1, [3, 4])] * 5).empty


def test_deviations_beyond_a_long_are_null(spark):
    found = whitened(spark, [(1, [0, 0]), (2, [3 << 30, 1]), (3, [1, 5])])
    assert found["deviation"].isna().tolist() == [True] * 6
