from pyspark.sql import functions as F

from riskloom.operators import cleaning, encoding
from riskloom.operators.schema import LoanSchema

# A tiny made-up schema: one flag, one category, one number, an id and a label.
TINY = LoanSchema(id_col="loan_id", label="defaulted", numeric=("x",), flags=("flag",), categoricals=("cat",))
SCHEMA = "loan_id string, x double, cat string, flag string, defaulted int"


def test_flags_map_yes_no_and_junk(spark):
    df = spark.createDataFrame(
        [("a", 1.0, "A", "\tYES", 0), ("b", 1.0, "A", "No ", 0), ("c", 1.0, "A", "maybe", 0), ("d", 1.0, "A", None, 0)],
        SCHEMA,
    )
    got = {r["loan_id"]: r["flag"] for r in cleaning.map_flags(df, ("flag",)).collect()}
    assert got == {"a": True, "b": False, "c": None, "d": None}


def test_normalize_strings_is_idempotent(spark):
    df = spark.createDataFrame([(" A\t", float("nan"), "  High School ", "Yes", 1)], SCHEMA)
    once = cleaning.normalize_strings(df)
    twice = cleaning.normalize_strings(once)
    assert [repr(r) for r in once.collect()] == [repr(r) for r in twice.collect()]
    row = once.collect()[0]
    assert row["loan_id"] == "a" and row["cat"] == "high school" and row["x"] != row["x"]


def test_dedupe_collapses_case_and_padding_but_keeps_other_ids(spark):
    df = spark.createDataFrame(
        [
            ("L1", 1.0, "Phd", "yes", 1),
            ("l1 ", 1.0, "PHD", " YES", 1),
            ("L2", 1.0, "Phd", "yes", 1),
            ("L3", float("nan"), None, None, 0),
            ("L3", None, None, "maybe", 0),
        ],
        SCHEMA,
    )
    out = cleaning.drop_duplicate_rows(df, TINY)
    assert out.count() == 3
    assert cleaning.drop_if_present(out, "loan_id").count() == 3
    assert cleaning.drop_if_present(out.drop("loan_id"), "loan_id").columns == out.drop("loan_id").columns


def test_duplicate_groups_count_rows_and_spellings(spark):
    df = spark.createDataFrame(
        [("L1", 1.0, "Phd", "yes", 1), ("L1", 1.0, "Phd", "yes", 1), ("l1", 1.0, "PHD", "YES", 1), ("L2", 2.0, "x", "no", 0)],
        SCHEMA,
    )
    rows = cleaning.duplicate_row_groups(df, TINY).collect()
    assert [(r["loan_id"], r["raw_rows"], r["raw_variants"]) for r in rows] == [("l1", 3, 2)]


def test_one_hot_levels_sorted_first_dropped_null_all_false(spark):
    df = spark.createDataFrame(
        [("a", 1.0, "phd", None, 0), ("b", 1.0, "bachelor", None, 0), ("c", 1.0, "high school", None, 1), ("d", 1.0, None, None, 1)],
        SCHEMA,
    )
    levels = encoding.fit_levels(df, ("cat",))
    assert levels.indicator_names() == ["cat_high_school", "cat_phd"]
    enc = encoding.one_hot_encode(df, levels).orderBy("loan_id").collect()
    assert [(r["cat_high_school"], r["cat_phd"]) for r in enc] == [(False, True), (False, False), (True, False), (False, False)]


def test_levels_that_share_an_indicator_name_fail(spark):
    df = spark.createDataFrame([("a", 1.0, "a", None, 0), ("b", 1.0, "high school", None, 0), ("c", 1.0, "high-school", None, 0)], SCHEMA)
    import pytest

    with pytest.raises(ValueError):
        encoding.fit_levels(df, ("cat",))


def test_unmapped_flag_values_keep_raw_spelling(spark):
    df = spark.createDataFrame([("a", 1.0, "x", " Y", 0), ("b", 1.0, "x", " Y", 0), ("c", 1.0, "x", None, 0), ("d", 1.0, "x", "NO", 0)], SCHEMA)
    rows = {(r["raw_value"], r["rows"]) for r in cleaning.unmapped_flag_values(df, ("flag",)).collect()}
    assert rows == {(" Y", 2), (None, 1)}


def test_profile_separates_null_and_nan(spark):
    df = spark.createDataFrame([("a", float("nan"), "x", "yes", 0), ("b", None, "X", "yes", 0), ("c", 1.5, "x", "yes", 0)], SCHEMA)
    prof = {r["column_name"]: r for r in cleaning.loan_column_profile(df).collect()}
    assert (prof["x"]["null_count"], prof["x"]["nan_count"], prof["x"]["distinct_values"]) == (1, 1, 1)
    assert prof["cat"]["distinct_values"] == 2
