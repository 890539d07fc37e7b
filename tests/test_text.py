from pyspark.sql import functions as F

from riskloom.functions.text import WHITESPACE, level_suffix, normalize_name, normalize_name_col

NAMES = {
    "LoanID": "loan_id",
    "HasCoSigner": "has_co_signer",
    "DTIRatio": "dtiratio",
    "Balance/Net": "balance_net",
    "a - b": "a___b",
    "Credit Score": "credit_score",
    " Age ": "age",
    "Interest/Rate": "interest_rate",
    "Credit-Score": "credit_score",
    "\tLoan ID ": "loan_id",
}


def test_whitespace_set_is_python_isspace():
    assert len(WHITESPACE) == 29
    assert "\t" in WHITESPACE and " " in WHITESPACE and "　" in WHITESPACE


def test_normalize_name_rule():
    for raw, want in NAMES.items():
        assert normalize_name(raw) == want, raw


def test_spark_rule_matches_python_rule(spark):
    df = spark.createDataFrame([(k,) for k in NAMES], "raw string")
    got = {r["raw"]: r["n"] for r in df.select("raw", normalize_name_col(F.col("raw")).alias("n")).collect()}
    assert got == {k: normalize_name(k) for k in NAMES}


def test_level_suffix():
    assert level_suffix("high school") == "high_school"
    assert level_suffix("master's") == "master_s"
    assert level_suffix("self-employed") == "self_employed"
