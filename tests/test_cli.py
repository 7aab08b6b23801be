"""The command-line entry point lists jobs and stores a job's result."""

from wardflow import __main__ as cli


def test_lists_jobs_over_a_data_folder(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "clinical.readmissions" in names and "pipeline.cdc_to_fact_tables" in names
    assert all("." in n and not n.split(".")[1].startswith("_") for n in names)


def test_runs_a_job_into_parquet(spark, sf001, scratch):
    out = f"{scratch}/census"
    before = spark.conf.get("spark.sql.timestampType", None)
    assert cli.main(["clinical.ed_census", sf001, "--as-of", "2024-06-30 23:30:00", "--format", "parquet", "--out", out]) == 0
    got = spark.read.parquet(out)
    assert got.columns == ["hour", "ed_visits", "unique_patients", "avg_length_of_stay_minutes"] and got.count() > 0
    spark.conf.unset("wardflow.asOf")
    if before is None:
        spark.conf.unset("spark.sql.timestampType")
    else:
        spark.conf.set("spark.sql.timestampType", before)
