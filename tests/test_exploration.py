"""Test imputation, encoding and cleaning against hand-computed values."""

from math import nan

import pytest

from talkmart.operators.exploration import imputation
from tests.builders import frame
from tests.comparison import assert_rows


@pytest.mark.parametrize(
    ("strategy", "fill"), [("mean", 4), ("median", 3), ("mode", 1)]
)
def test_impute_fills_nulls_and_nans(spark, strategy, fill):
    observed = [1.0, 1.0, 3.0, 3.0, 12.0]
    df = frame(
        spark, "x double, void double", [(x, nan) for x in [*observed, None, nan]]
    )
    imputed = imputation.impute(df, ["x", "void"], strategy)
    assert_rows(imputed, [(x, None) for x in [*observed, fill, fill]])


def test_impute_rejects_unknown_strategy(spark):
    with pytest.raises(ValueError, match="strategy"):
        imputation.impute(frame(spark, "x double", []), ["x"], "zero")
