"""Boundary rows with hand-computed answers."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from wardflow import schemas
from wardflow.functions import dates
from wardflow.operators import changes, clinical, cost, facts, latency, snapshots, staging

AS_OF = "2024-06-30 23:30:00"
TS = dt.datetime


def test_blood_pressure_and_temperature_classes(spark):
    df = spark.createDataFrame([(140, 50, "38.0"), (139, 89, "38.1"), (89, 70, "36.0"), (None, None, "35.9")],
                               "s int, d int, t string").withColumn("t", F.col("t").cast("decimal(4,1)"))
    got = [(r.bp, r.tp) for r in df.select(staging.bp_status(F.col("s"), F.col("d")).alias("bp"),
                                            staging.temp_status(F.col("t")).alias("tp")).collect()]
    assert got == [("HYPERTENSIVE", "NORMAL"), ("NORMAL", "FEVER"), ("HYPOTENSIVE", "NORMAL"), ("NORMAL", "HYPOTHERMIA")]


def test_bmi_bands_and_compat(spark):
    df = spark.createDataFrame([("18.49",), ("24.90",), ("24.95",), ("29.95",), (None,)], "b string") \
        .withColumn("b", F.col("b").cast("decimal(5,2)"))
    fixed = [r[0] for r in df.select(facts.bmi_category(F.col("b"))).collect()]
    old = [r[0] for r in df.select(facts.bmi_category(F.col("b"), compat=True)).collect()]
    assert fixed == ["Underweight", "Normal", "Normal", "Overweight", None]
    assert old == ["Underweight", "Normal", "Obese", "Obese", "Obese"]


def test_age_counts_year_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2006, 12, 31),), (None,)], "dob date")
    rows = df.select(dates.age_at(F.col("dob"), "2024-01-01 00:00:00").alias("a")).select(
        "a", facts.age_group(F.col("a")).alias("g")).collect()
    assert [(r.a, r.g) for r in rows] == [(18, "Adult"), (None, "Senior")]


def test_differences_count_boundaries(spark):
    df = spark.createDataFrame([(TS(2024, 1, 1, 10, 59), TS(2024, 1, 1, 11, 1)), (TS(2024, 1, 1, 23, 0), TS(2024, 1, 2, 1, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    r = df.select(dates.hour_diff(F.col("a"), F.col("b")).alias("h"), dates.day_diff(F.col("a"), F.col("b")).alias("d"),
                  dates.minute_diff(F.col("a"), F.col("b")).alias("m")).collect()
    assert [(x.h, x.d, x.m) for x in r] == [(1, 0, 2), (2, 1, 120)]
    y = spark.createDataFrame([(dt.date(2007, 12, 31), dt.date(2025, 1, 1))], "a date, b date")
    assert y.select(dates.year_diff(F.col("a"), F.col("b"))).first()[0] == 18
    w = spark.createDataFrame([(TS(2024, 6, 30, 12),), (TS(2024, 7, 1, 12),)], "t timestamp_ntz")
    assert [r[0] for r in w.select(dates.day_of_week_sunday0(F.col("t"))).collect()] == [0, 1]


def _log(spark, rows, key="k"):
    return spark.createDataFrame(rows, f"{key} string, v string, _cdc_operation string, _cdc_sequence bigint")


def test_current_state_delete_wins_and_copies_count_once(spark):
    log = _log(spark, [("a", "1", "INSERT", 1), ("a", "2", "UPDATE", 2), ("a", None, "DELETE", 3),
                       ("b", "1", "INSERT", 4), ("b", "2", "UPDATE", 5), ("b", "2", "UPDATE", 5),
                       ("c", "x", None, 6), ("d", "1", "INSERT", 7), ("d", "9", "update", 8)])
    cur = {r.k: r.v for r in changes.current_state(log, "k").collect()}
    assert cur == {"b": "2", "d": "1"}
    assert changes.filter_upserts(log).filter("k = 'a'").count() == 2


def test_current_state_ignores_input_order(spark):
    rows = [(f"k{i % 7}", str(i), "DELETE" if i % 11 == 0 else "UPDATE", i) for i in range(200)]
    a = changes.current_state(_log(spark, rows), "k")
    b = changes.current_state(_log(spark, list(reversed(rows))).repartition(5), "k")
    assert sorted(a.collect()) == sorted(b.collect())


def test_lifetime_charges_summed_before_joins(spark):
    cdc = ", created_at timestamp_ntz, updated_at timestamp_ntz, _cdc_timestamp timestamp_ntz, _cdc_operation string, _cdc_sequence bigint"
    t = TS(2024, 1, 1)
    p = spark.createDataFrame([("P1", "a", "b", None, None, None, None, None, None, None, None, None, None, t, t, t, "INSERT", 1)],
                              schemas.RAW_PATIENTS)
    e = spark.createDataFrame([(f"E{i}", "P1", "INPATIENT", t, None, None, None, None, None, None, None,
                                decimal.Decimal(c), t, t, t, "INSERT", 10 + i) for i, c in enumerate(["100.00", "50.00"])],
                              schemas.RAW_ENCOUNTERS)
    rx = spark.createDataFrame([(f"R{i}", "P1", "E0") + (None,) * 10 + (t, t, t, "INSERT", 20 + i) for i in range(2)],
                               schemas.RAW_PRESCRIPTIONS)
    labs = spark.createDataFrame([(f"L{i}", "P1", "E0") + (None,) * 9 + (t, t, t, "INSERT", 30 + i) for i in range(3)],
                                 schemas.RAW_LAB_RESULTS)
    assert cdc
    fixed = facts.patient_summary(p, e, rx, labs, AS_OF).first()
    old = facts.patient_summary(p, e, rx, labs, AS_OF, compat=True).first()
    assert fixed.lifetime_charges == decimal.Decimal("150.00") and old.lifetime_charges == decimal.Decimal("900.00")
    assert (fixed.total_encounters, fixed.total_prescriptions, fixed.total_lab_results) == (2, 2, 3)


def _encounters(spark, rows):
    cols = schemas.CURATED_ENCOUNTERS.fieldNames()
    full = [dict(zip(cols, [None] * len(cols)), **r) for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], schemas.CURATED_ENCOUNTERS)


def _patients(spark, ids):
    cols = schemas.CURATED_PATIENTS.fieldNames()
    rows = [tuple({"patient_id": i, "first_name": "Ann", "last_name": "Lee", "date_of_birth": dt.date(1960, 5, 1),
                   "created_at": TS(2020, 1, 1), "updated_at": TS(2020, 1, 1)}.get(c) for c in cols) for i in ids]
    return spark.createDataFrame(rows, schemas.CURATED_PATIENTS)


def test_readmission_window(spark):
    out = TS(2024, 6, 1, 10, 0)
    rows = [{"encounter_id": "I", "patient_id": "P", "encounter_type": "INPATIENT", "status": "DISCHARGED",
             "encounter_date": TS(2024, 5, 28), "discharge_date": out, "diagnosis_code": "I10"}]
    for eid, when in [("same", out), ("minute", TS(2024, 6, 1, 10, 1)), ("day30", TS(2024, 7, 1, 23, 0)),
                      ("day31", TS(2024, 7, 2, 0, 1))]:
        rows.append({"encounter_id": eid, "patient_id": "P", "encounter_type": "OUTPATIENT", "status": "ACTIVE",
                     "encounter_date": when, "diagnosis_code": "R51"})
    got = clinical.readmissions(_encounters(spark, rows), _patients(spark, ["P"]), AS_OF).collect()
    assert sorted((r.readmit_encounter_id, r.days_to_readmit) for r in got) == [("day30", 30), ("minute", 0)]


def test_hba1c_mean_of_plain_numerals(spark):
    e = _encounters(spark, [{"encounter_id": "E", "patient_id": "P", "encounter_type": "OUTPATIENT",
                             "encounter_date": TS(2024, 6, 1), "diagnosis_code": "E11.9", "status": "ACTIVE"}])
    cols = schemas.CURATED_LAB_RESULTS.fieldNames()
    labs = spark.createDataFrame([tuple({"lab_result_id": f"L{i}", "encounter_id": "E", "patient_id": "P",
                                         "test_code": "HBA1C", "test_name": "HbA1c", "result_value": v,
                                         "test_date": TS(2024, 6, 1)}.get(c) for c in cols)
                                  for i, v in enumerate(["6.5", "7.5", "pending"])], schemas.CURATED_LAB_RESULTS)
    assert clinical.diabetes_cohort(_patients(spark, ["P"]), e, labs, AS_OF).count() == 0
    more = labs.unionByName(labs.limit(1).withColumn("lab_result_id", F.lit("L9")).withColumn("result_value", F.lit("8.0")))
    assert clinical.diabetes_cohort(_patients(spark, ["P"]), e, more, AS_OF).first().avg_hba1c == (6.5 + 7.5 + 8.0) / 3


def test_turnaround_median_and_p95(spark):
    cols = schemas.CURATED_LAB_RESULTS.fieldNames()
    base = TS(2024, 6, 10, 8, 0)
    rows = [tuple({"lab_result_id": f"L{h}", "encounter_id": "E", "patient_id": "P", "test_code": "X", "test_name": "X",
                   "test_date": base, "result_date": base + dt.timedelta(hours=h)}.get(c) for c in cols) for h in (1, 2, 3, 10)]
    r = clinical.lab_turnaround(spark.createDataFrame(rows, schemas.CURATED_LAB_RESULTS), AS_OF, min_n=1).first()
    assert r.median_turnaround_hours == 2.5 and abs(r.p95_turnaround_hours - 8.95) < 1e-9


def test_cost_status_boundaries(spark):
    m = spark.createDataFrame([(TS(2024, 6, 30, 1), f"W{c}", "XSMALL", "RUNNING", decimal.Decimal(c) / 2, None, None, 0)
                               for c in (50, 75, 100)], schemas.METERING)
    got = {r.warehouse_name: r.budget_status for r in cost.cost_today(m, AS_OF).collect()}
    assert got == {"W50": "HEALTHY: <50%", "W75": "NORMAL: 50-75%", "W100": "WARNING: 75%+"}


def test_no_anomaly_from_one_day_or_constant_use(spark):
    one = spark.createDataFrame([(TS(2024, 6, 30, 1), "W", "XSMALL", "RUNNING", decimal.Decimal("9.0"), None, None, 0)],
                                schemas.METERING)
    flat = spark.createDataFrame([(TS(2024, 6, d, 1), "W", "XSMALL", "RUNNING", decimal.Decimal("3.0"), None, None, 0)
                                  for d in range(20, 31)], schemas.METERING)
    for m in (one, flat):
        assert cost.cost_anomalies(m, cost.cost_baseline(m, AS_OF), AS_OF).count() == 0


def test_spike_is_flagged(spark):
    days = [(TS(2024, 6, d, 1), "W", "XSMALL", "RUNNING", decimal.Decimal("2.0"), None, None, 0) for d in range(5, 30)]
    days.append((TS(2024, 6, 30, 1), "W", "XSMALL", "RUNNING", decimal.Decimal("40.0"), None, None, 0))
    m = spark.createDataFrame(days, schemas.METERING)
    anomalies = cost.cost_anomalies(m, cost.cost_baseline(m, AS_OF), AS_OF)
    assert anomalies.first().anomaly_severity.startswith("CRITICAL")
    alert = cost.cost_alerts(anomalies, AS_OF).collect()
    assert len(alert) == 1 and alert[0].anomaly_count == 1 and alert[0].acknowledged is False
    assert cost.cost_spikes(m, AS_OF).first().usage_date == dt.date(2024, 6, 30)


def test_budget_status_boundaries(spark):
    b = spark.createDataFrame([(dt.date(2024, 6, 1), w, decimal.Decimal("100.00"), decimal.Decimal("75.00"))
                               for w in ("NONE", "AT75", "AT100")], schemas.MONTHLY_BUDGET)
    m = spark.createDataFrame([(TS(2024, 6, 2), "AT75", "XSMALL", "RUNNING", decimal.Decimal("37.5"), None, None, 0),
                               (TS(2024, 6, 2), "AT100", "XSMALL", "RUNNING", decimal.Decimal("50"), None, None, 0)],
                              schemas.METERING)
    got = {r.warehouse_name: r.budget_status for r in cost.budget_utilization(b, m, AS_OF).collect()}
    assert got == {"NONE": "WITHIN BUDGET", "AT75": "APPROACHING LIMIT", "AT100": "BUDGET EXCEEDED"}


def test_latency_percentiles_by_rank(spark):
    rows = [("q", f"id{i}", float(i), 1, TS(2024, 6, 1), True, None, None) for i in range(1, 21)]
    rows.append(("q", None, 5000.0, None, TS(2024, 6, 1), False, "timeout", None))
    r = {x.query_name: x for x in latency.latency_report(spark.createDataFrame(rows, schemas.QUERY_LOG)).collect()}
    q = r["q"]
    assert (q.executed, q.failed, q.success_count, q.p95_ms, q.p99_ms, q.median_ms) == (21, 1, 20, 20.0, 20.0, 10.5)
    assert q.pct_under_sla == 100.0 and q.target_met is True and r["ALL"].executed == 21


def test_latency_rank_selection_on_wide_values(spark):
    import random

    rng = random.Random(5)
    values = [rng.lognormvariate(4, 1.5) for _ in range(3000)] + [0.0, 0.0, 1e7]
    rows = [("q", None, v, 1, TS(2024, 6, 1), True, None, None) for v in values]
    q = [x for x in latency.latency_report(spark.createDataFrame(rows, schemas.QUERY_LOG)).collect() if x.query_name == "q"][0]
    s = sorted(values)
    n = len(s)
    assert q.p95_ms == s[n * 95 // 100] and q.p99_ms == s[n * 99 // 100]
    assert q.median_ms == (s[(n - 1) // 2] + s[n // 2]) / 2


def test_retention_on_leap_day(spark):
    df = spark.createDataFrame([("P1",)], "patient_id string")
    r = snapshots.stamp_snapshot(df, "2024-02-29 10:00:00", "u").first()
    assert r.retention_until == dt.date(2031, 2, 28) and r.backup_user == "u"


def test_pending_and_status_positions(spark):
    log = _log(spark, [("a", "1", "INSERT", 1), ("a", "1", "INSERT", 1), ("a", "2", None, 2), ("b", "1", "INSERT", 3)])
    pend = {r.stream_name: r.pending_changes for r in changes.pending_changes({"x": log, "y": log}, {"x": 1}).collect()}
    assert pend == {"x": 2, "y": 3, "TOTAL": 5}
    st = {r.stream_name: r for r in changes.stream_status({"x": log, "y": log}, {"x": (3, "2024-06-01 00:00:00")}, AS_OF).collect()}
    assert st["x_stream"].has_data is False and st["x_stream"].stale is True and st["y_stream"].has_data is True
    assert st["y_stream"].stale is None and st["x_stream"].stale_after == TS(2024, 6, 15)


def test_mean_of_just_the_threshold_is_not_above_it(spark):
    import datetime as dt
    import itertools

    from wardflow.operators import clinical

    day = dt.datetime(2024, 5, 1)
    patients = spark.createDataFrame([("P", "A", "B", day.date(), "Other")], "patient_id string, first_name string, last_name string, date_of_birth date, gender string")
    encounters = spark.createDataFrame([("E", "P", day, "E11.9")], "encounter_id string, patient_id string, encounter_date timestamp_ntz, diagnosis_code string")
    for values in list(itertools.permutations(["5.0", "5.8", "8.4", "8.8"]))[::6]:
        labs = spark.createDataFrame([(str(i), "E", "HBA1C", v) for i, v in enumerate(values)],
                                     "lab_result_id string, encounter_id string, test_code string, result_value string").coalesce(1)
        assert clinical.diabetes_cohort(patients, encounters, labs, "2024-06-30 23:30:00").count() == 0
