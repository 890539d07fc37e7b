"""Random small scoring runs: the distributed evaluation equals a brute-force one."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskloom.operators.evaluation import Evaluation

# Scores drawn from a coarse grid so that ties are common.
scores = st.lists(st.tuples(st.integers(0, 1), st.integers(0, 12)), min_size=2, max_size=40)


def _brute(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        return None
    auc = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    best = (0, float("inf"))
    for t in sorted(set(pos + neg), reverse=True):
        tp = sum(p >= t for p in pos)
        fp = sum(n >= t for n in neg)
        j = tp * len(neg) - fp * len(pos)
        if j > best[0]:
            best = (j, t)
    return auc, best[1]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(runs=st.lists(scores, min_size=1, max_size=3))
def test_auc_and_cutoff_match_brute_force(spark, runs):
    rows = []
    for r, run in enumerate(runs):
        rows += [(f"r{r}", f"l{i}", y, s / 10.0) for i, (y, s) in enumerate(run)]
    df = spark.createDataFrame(rows, "run_id string, loan_id string, y_true int, y_proba double")
    # Several score ranges per run, as very large runs have them.
    ev = Evaluation(df, range_rows=2)
    got = {r["run_id"]: (r["roc_auc"], r["threshold"]) for r in ev.optimal().collect()}
    for r, run in enumerate(runs):
        want = _brute([(y, s / 10.0) for y, s in run])
        if want is None:
            assert f"r{r}" not in got
        else:
            assert abs(got[f"r{r}"][0] - want[0]) < 1e-12 and got[f"r{r}"][1] == want[1]
