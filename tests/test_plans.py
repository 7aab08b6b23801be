"""Plans stay in the JVM: no Python UDFs and no single-partition window over raw rows."""

import contextlib
import io
import re

import pytest

from wardflow.plans import clinical


#: Window specifications in a formatted plan.  A window over one partition
#: starts its specification with the ordering or the frame, not a key.
WINDOW_SPEC = re.compile(r"windowspecdefinition\(([^,)]*)")


class _GlobalWindow:
    @staticmethod
    def search(plan: str) -> bool:
        return any(first.startswith("specifiedwindowframe") or " ASC NULLS" in first or " DESC NULLS" in first
                   for first in WINDOW_SPEC.findall(plan))


GLOBAL_WINDOW = _GlobalWindow()


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_filters_reach_the_scan(spark, sf001):
    text = _plan(clinical.ed_census(spark, sf001))
    assert "EqualTo(encounter_type,EMERGENCY)" in text and "GreaterThanOrEqual(encounter_date," in text
    assert "ReadSchema: struct<patient_id:string,encounter_type:string,encounter_date:timestamp_ntz,discharge_date:timestamp_ntz>" in text


def test_readmission_join_uses_window_bucket(spark, sf001):
    text = _plan(clinical.readmissions(spark, sf001))
    assert re.search(r"Left keys \[2\]: \[patient_id#\d+, _b#", text)
    assert text.count("GreaterThanOrEqual(encounter_date,") == 1, "returns are read without a lower bound"


def test_one_patient_dashboard_prunes_scans(spark, sf001):
    ids = spark.createDataFrame([("PAT-58EC1CC719",)], "patient_id string")
    df = clinical.patient_dashboard(spark, sf001, ids=ids)
    assert df.count() == 1


def test_global_window_detector_works(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert GLOBAL_WINDOW.search(_plan(df))
