"""Property checks against straightforward Python statements of the rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wardflow.operators import changes

OPS = st.sampled_from(["INSERT", "UPDATE", "DELETE", None, "update", "MERGE"])


@st.composite
def change_logs(draw):
    n = draw(st.integers(min_value=0, max_value=40))
    rows, seq = [], 0
    for _ in range(n):
        seq += draw(st.integers(min_value=1, max_value=3))
        row = (draw(st.sampled_from(["a", "b", "c", "d"])), draw(st.text(max_size=3)), draw(OPS), seq)
        rows.append(row)
        if draw(st.booleans()) and draw(st.booleans()):
            rows.append(row)
    return draw(st.permutations(rows))


def _expected(rows):
    best = {}
    for k, v, op, seq in rows:
        if op in ("INSERT", "UPDATE", "DELETE") and (k not in best or seq > best[k][2]):
            best[k] = (v, op, seq)
    return sorted((k, v, op, s) for k, (v, op, s) in best.items() if op != "DELETE")


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=change_logs())
def test_current_state_equals_brute_force(spark, rows):
    df = spark.createDataFrame(list(rows), "k string, v string, _cdc_operation string, _cdc_sequence bigint")
    got = sorted(tuple(r) for r in changes.current_state(df.repartition(3), "k").collect())
    assert got == _expected(rows)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=change_logs(), consumed=st.integers(min_value=0, max_value=60))
def test_pending_changes_equals_brute_force(spark, rows, consumed):
    df = spark.createDataFrame(list(rows), "k string, v string, _cdc_operation string, _cdc_sequence bigint")
    got = {r.stream_name: r.pending_changes for r in changes.pending_changes({"log": df}, {"log": consumed}).collect()}
    want = len({s for _, _, _, s in rows if s > consumed})
    assert got == {"log": want, "TOTAL": want}


def test_day_differences_at_midnight_edges(spark):
    from wardflow.functions import dates
    pairs = [(dt.datetime(2024, 2, 28, 23, 59, 59), dt.datetime(2024, 3, 1, 0, 0, 0)),
             (dt.datetime(2023, 12, 31, 23, 0), dt.datetime(2024, 1, 1, 0, 30))]
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [tuple(r) for r in df.select(dates.day_diff(F.col("a"), F.col("b")), dates.hour_diff(F.col("a"), F.col("b")),
                                       dates.year_diff(F.col("a"), F.col("b"))).collect()]
    assert got == [(2, 25, 0), (1, 1, 1)]
