import pytest
from pyspark.sql import functions as F

from riskloom.functions.text import NA_TOKENS, na_to_null
from riskloom.plans.preparation import normalized_columns


def test_every_missing_value_token_is_null(spark):
    values = list(NA_TOKENS) + ["na", " NA", "0", "N.A."]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["v"]: r["n"] for r in df.select("v", na_to_null(F.col("v")).alias("n")).collect()}
    assert all(got[t] is None for t in NA_TOKENS)
    assert [got[v] for v in ["na", " NA", "0", "N.A."]] == ["na", " NA", "0", "N.A."]
    assert len(NA_TOKENS) == 19


def test_colliding_column_names_fail(spark):
    df = spark.createDataFrame([(1, 2)], "LoanID int, loan_id int")
    with pytest.raises(ValueError):
        normalized_columns(df)
    ok = normalized_columns(spark.createDataFrame([(1, 2)], "`LoanID` int, `Balance/Net` int"))
    assert ok.columns == ["loan_id", "balance_net"]
