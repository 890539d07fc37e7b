"""Reference SQL for the cleaning, encoding and profiling jobs (DuckDB dialect)."""

from riskloom.functions.text import WHITESPACE

# The white-space set of Python's str.isspace(), spelled with chr() for SQL.
WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)

TEXT = ["loan_id", "education", "employment_type", "marital_status", "loan_purpose"]
FLAGS = ["has_mortgage", "has_dependents", "has_co_signer"]
COLUMNS = [
    "loan_id", "age", "income", "loan_amount", "credit_score", "months_employed", "num_credit_lines",
    "interest_rate", "loan_term", "dti_ratio", "education", "employment_type", "marital_status",
    "has_mortgage", "has_dependents", "loan_purpose", "has_co_signer", "defaulted",
]
DOUBLES = ["interest_rate", "dti_ratio"]


def _clean(c: str) -> str:
    if c in FLAGS:
        return f"CASE lower(trim({c}, {WS})) WHEN 'yes' THEN true WHEN 'no' THEN false END AS {c}"
    if c in TEXT:
        return f"lower(trim({c}, {WS})) AS {c}"
    if c in DOUBLES:
        return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
    return c


CLEAN_SELECT = ", ".join(_clean(c) for c in COLUMNS)

STRIPPED_LOWER_TEXT_SQL = "SELECT " + ", ".join(
    f"lower(trim({c}, {WS})) AS {c}" if c in TEXT + FLAGS else c for c in COLUMNS
) + " FROM loan_records"

FLAG_BOOLEANS_SQL = "SELECT loan_id, " + ", ".join(
    f"CASE lower(trim({c}, {WS})) WHEN 'yes' THEN true WHEN 'no' THEN false END AS {c}" for c in FLAGS
) + " FROM loan_records"

DISTINCT_CLEAN_ROWS_SQL = f"SELECT DISTINCT {CLEAN_SELECT} FROM loan_records"

DISTINCT_ROWS_WITHOUT_ID_SQL = (
    "SELECT " + ", ".join(c for c in COLUMNS if c != "loan_id") + f" FROM ({DISTINCT_CLEAN_ROWS_SQL})"
)

DUPLICATE_ROW_GROUPS_SQL = f"""
WITH c AS (SELECT {CLEAN_SELECT}, row({", ".join("r." + x for x in COLUMNS)}) AS raw FROM loan_records r)
SELECT loan_id, count(*) AS raw_rows, count(DISTINCT raw) AS raw_variants
FROM c GROUP BY {", ".join(COLUMNS)} HAVING count(*) >= 2
"""

UNMAPPED_FLAGS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, count(*) AS rows FROM loan_records "
    f"WHERE lower(trim({c}, {WS})) IS NULL OR lower(trim({c}, {WS})) NOT IN ('yes', 'no') GROUP BY {c}"
    for c in FLAGS
)

CLASS_BALANCE_SQL = f"""
WITH d AS ({DISTINCT_CLEAN_ROWS_SQL})
SELECT defaulted, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM d GROUP BY defaulted
"""

CATEGORIES = ["education", "employment_type", "marital_status", "loan_purpose"]

CATEGORY_LEVELS_SQL = f"""
WITH d AS ({DISTINCT_CLEAN_ROWS_SQL}),
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS level FROM d WHERE {c} IS NOT NULL" for c in CATEGORIES)}),
n AS (SELECT column_name, level, count(*) AS row_count FROM l GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) AS INTEGER) AS level_rank FROM n)
SELECT column_name, level, level_rank, level_rank = 1 AS dropped,
       CASE WHEN level_rank > 1 THEN column_name || '_' || regexp_replace(level, '[^a-z0-9]+', '_', 'g') END AS indicator_name,
       row_count
FROM r
"""

# Kept category levels of the delivered loan data, in indicator-column order.
INDICATOR_LEVELS = [
    ("education", "high school"),
    ("education", "master's"),
    ("education", "phd"),
    ("employment_type", "part-time"),
    ("employment_type", "self-employed"),
    ("employment_type", "unemployed"),
    ("marital_status", "married"),
    ("marital_status", "single"),
    ("loan_purpose", "business"),
    ("loan_purpose", "education"),
    ("loan_purpose", "home"),
    ("loan_purpose", "other"),
]


def _indicator(c: str, level: str) -> str:
    import re

    name = f"{c}_{re.sub('[^a-z0-9]+', '_', level)}"
    quoted = level.replace("'", "''")
    return f"coalesce({c} = '{quoted}', false) AS {name}"


ONE_HOT_INDICATORS_SQL = (
    "SELECT loan_id, " + ", ".join(_indicator(c, lv) for c, lv in INDICATOR_LEVELS) + f" FROM ({DISTINCT_CLEAN_ROWS_SQL})"
)

_PROFILE = []
for _c in COLUMNS:
    _nan = f"isnan({_c})" if _c in DOUBLES else "false"
    _PROFILE.append(
        f"SELECT '{_c}' AS column_name, count(*) AS row_count, count(*) - count({_c}) AS null_count, "
        f"count(*) FILTER (WHERE {_nan}) AS nan_count, "
        f"count(DISTINCT CASE WHEN NOT coalesce({_nan}, false) THEN {_c} END) AS distinct_values FROM loan_records"
    )
LOAN_COLUMN_PROFILE_SQL = " UNION ALL ".join(_PROFILE)

HEADER_NAMES_SQL = f"""
WITH h AS (
  SELECT file_name, unnest(string_split(regexp_replace(line_text, '\\r$', ''), ',')) AS raw_name
  FROM loan_csv_lines WHERE line_no = 1
)
SELECT raw_name,
       lower(regexp_replace(translate(trim(raw_name, {WS}), ' -/', '___'), '([a-z0-9])([A-Z])', '\\1_\\2', 'g')) AS normalised_name,
       count(DISTINCT file_name) AS file_count
FROM h GROUP BY raw_name
"""

# Per-class training quotas of the 80/20 split: test gets ceil(n / 5) rows,
# class c gets floor(n_c * n_train / n) training rows, and rows still missing
# go to the classes with the largest remainders (ties: smaller label).
SPLIT_QUOTAS = f"""
d AS ({DISTINCT_CLEAN_ROWS_SQL}),
c AS (SELECT defaulted, count(*) AS n_c FROM d GROUP BY defaulted),
t AS (SELECT sum(n_c) AS n, sum(n_c) - (sum(n_c) + 4) // 5 AS n_train FROM c),
q AS (
  SELECT c.defaulted, c.n_c, t.n, t.n_train, (c.n_c * t.n_train) // t.n AS fl, (c.n_c * t.n_train) % t.n AS rem
  FROM c, t
),
r AS (
  SELECT *, n_train - sum(fl) OVER () AS short, row_number() OVER (ORDER BY rem DESC, defaulted) AS k FROM q
),
quota AS (
  SELECT defaulted, n_c, n, n_train, CAST(fl + CASE WHEN k <= short THEN 1 ELSE 0 END AS BIGINT) AS train_rows FROM r
)
"""

WRITTEN_SPLIT_COUNTS_SQL = f"""WITH {SPLIT_QUOTAS}
SELECT 'train' AS split, defaulted, train_rows AS rows FROM quota
UNION ALL SELECT 'test', defaulted, CAST(n_c - train_rows AS BIGINT) FROM quota
"""

BALANCED_WEIGHTS_SQL = f"""WITH {SPLIT_QUOTAS}
SELECT defaulted, train_rows,
       CAST(sum(train_rows) OVER () AS DOUBLE) / (count(*) OVER () * train_rows) AS weight_by_share,
       CAST(max(train_rows) OVER () AS DOUBLE) / train_rows AS weight_by_max
FROM quota
"""

DATASET_SHAPE_SQL = f"""WITH {SPLIT_QUOTAS}
SELECT CAST(sum(train_rows) AS BIGINT) AS training_samples, CAST(sum(n_c - train_rows) AS BIGINT) AS test_samples,
       CAST(24 AS INTEGER) AS feature_count
FROM quota
"""

NUMERIC = ["age", "income", "loan_amount", "credit_score", "months_employed", "num_credit_lines", "interest_rate", "loan_term", "dti_ratio"]


def _indicator_value(c: str, level: str) -> str:
    import re

    name = f"{c}_{re.sub('[^a-z0-9]+', '_', level)}"
    quoted = level.replace("'", "''")
    return f"CASE WHEN {c} = '{quoted}' THEN 1.0 ELSE 0.0 END AS {name}"


UNSCALED_FEATURES_SQL = (
    "SELECT loan_id AS row_id, "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC)
    + ", "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in FLAGS)
    + ", "
    + ", ".join(_indicator_value(c, lv) for c, lv in INDICATOR_LEVELS)
    + f", defaulted FROM ({DISTINCT_CLEAN_ROWS_SQL})"
)
