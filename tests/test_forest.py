"""Forests grown from packed rows."""

import numpy as np
from sparkclassify.operators.features import fit_tabular_encoder
from sparkclassify.plans import census


def encoded(spark, n=3000):
    """Made-up rows: the label follows a category and a number, one row in ten goes the other way."""
    random = np.random.default_rng(5)
    colour, size, noise = random.choice(["red", "blue", "green"], n), random.integers(0, 500, n), random.integers(0, 9, n)
    label = ((colour == "red") ^ (size > 350)) ^ (random.random(n) < 0.1)
    rows = [(str(c), int(s), int(z), "yes" if y else "no") for c, s, z, y in zip(colour, size, noise, label)]
    df = spark.createDataFrame(rows, "colour string, size int, noise int, answer string")
    return df, fit_tabular_encoder(df, ["colour"], ["size", "noise"], "answer")


def test_the_income_forest_and_tree_grow_from_one_packed_table(monkeypatch):
    made = []
    monkeypatch.setattr(census, "pack_rows", lambda *_: made.append(object()) or made[-1])
    monkeypatch.setattr(census, "fit_forest", lambda rows, *_, **how: rows)
    survey = census.Encoded(census.Prepared(None, None, None, None, None, 10, 0), None)
    assert census.income_forest(survey) is census.income_tree(survey) is made[0] and len(made) == 1
