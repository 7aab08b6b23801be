"""Generated tables follow their distributions and ignore partitioning."""

from pyspark.sql import functions as F

from wardflow.operators import synthetic as gen

AS_OF = "2024-06-30 23:30:00"
N = 12000


def test_patients(spark):
    p = gen.generate_patients(spark, N, 11, AS_OF)
    assert p.count() == N and p.select("patient_id").distinct().count() == N
    shares = {r.gender: r["count"] / N for r in p.groupBy("gender").count().collect()}
    assert set(shares) == {"Male", "Female", "Other"} and all(abs(s - 1 / 3) < 0.02 for s in shares.values())
    today = F.lit("2024-06-30").cast("date")
    r = p.select(F.min(F.year(today) - F.year("date_of_birth")).alias("a0"), F.max(F.year(today) - F.year("date_of_birth")).alias("a1"),
                 F.min(F.datediff(today, F.to_date("created_at"))).alias("c0"),
                 F.max(F.datediff(today, F.to_date("created_at"))).alias("c1"),
                 F.sum((F.col("updated_at") < F.col("created_at")).cast("int")).alias("bad")).first()
    assert r.a0 >= 1 and r.a1 <= 95 and r.c0 >= 365 and r.c1 <= 3650 and r.bad == 0


def test_encounters_and_labs(spark):
    p = gen.generate_patients(spark, N, 11, AS_OF)
    e = gen.generate_encounters(p, 11, AS_OF)
    n = e.count()
    assert abs(n / N - gen.clamped_poisson_mean(5, 1, 20)) / gen.clamped_poisson_mean(5, 1, 20) < 0.02
    shares = {r.encounter_type: r["count"] / n for r in e.groupBy("encounter_type").count().collect()}
    for t, w in gen.ENCOUNTER_TYPES:
        assert abs(shares[t] - w) < 0.01
    assert e.join(p, "patient_id", "left_anti").count() == 0
    assert e.filter(F.col("encounter_date") > F.lit(AS_OF).cast("timestamp_ntz")).count() == 0
    bad_stay = e.filter((F.col("discharge_date").isNotNull()) &
                        ((F.col("discharge_date") < F.col("encounter_date") + F.expr("INTERVAL 2 HOURS"))
                         | (F.col("discharge_date") > F.col("encounter_date") + F.expr("INTERVAL 240 HOURS"))))
    assert bad_stay.count() == 0
    labs = gen.generate_labs(e, 11)
    m = labs.count()
    non_tele = e.filter("encounter_type != 'TELEHEALTH'").count()
    assert abs(m / non_tele - gen.clamped_poisson_mean(3, 1, 8)) / gen.clamped_poisson_mean(3, 1, 8) < 0.02
    flags = {r.abnormal_flag: r["count"] / m for r in labs.groupBy("abnormal_flag").count().collect()}
    assert abs(flags[None] - 0.80) < 0.01 and abs(flags["CRITICAL"] - 0.05) < 0.01
    assert abs(flags["HIGH"] + flags["LOW"] - 0.15) < 0.01
    assert labs.join(e.filter("encounter_type = 'TELEHEALTH'"), "encounter_id", "left_semi").count() == 0
    assert labs.groupBy("encounter_id", "test_code").count().filter("count > 1").count() == 0


def test_output_does_not_depend_on_partitioning(spark):
    a = gen.generate_encounters(gen.generate_patients(spark, 3000, 5, AS_OF), 5, AS_OF)
    b = gen.generate_encounters(gen.generate_patients(spark, 3000, 5, AS_OF).repartition(7), 5, AS_OF).repartition(3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
