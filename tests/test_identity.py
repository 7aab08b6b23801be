"""Finding one person's records by number and by name, over patients invented for the tests."""

import datetime as dt

from wardflow.operators.identity import duplicate_patients

SCHEMA = "patient_id string, first_name string, last_name string, date_of_birth date, ssn string, person_id string"


def found(spark, rows):
    born = dt.date(1970, 1, 2)
    table = spark.createDataFrame([(i, f, l, born if b else None, s, "x") for i, f, l, b, s in rows], SCHEMA)
    return {r.patient_id: (r.person_id, r.records) for r in duplicate_patients(table).collect()}


def test_matches_chain_through_names_and_numbers(spark):
    assert found(spark, [
        ("d", "Ana", "Gray", True, "900-11-2222"), ("c", "Ana", "Hill", True, "900112222"),
        ("b", " ANA\t", "hill", True, None), ("z", "Ana", "Hill", True, "900 33 4444"), ("a", None, None, False, "900334444"),
        ("e", "\u00c1na", "Hill", True, None), ("f", "Ana", "Hill", False, None),
    ]) == {i: ("a", 5) for i in "abcdz"}


def test_missing_values_match_nothing(spark):
    assert found(spark, [
        ("a", "Bo", None, True, None), ("b", "Bo", None, True, None), ("c", " ", "Lee", True, "12345678"),
        ("d", "\u00a0", "Lee", True, "12345678"), ("e", "Bo", "Lee", False, ""), ("f", "Bo", "Lee", False, ""),
        ("g", "Cy", "Fox", True, "900556666"), ("g", "Cy", "Fox", True, "900556666"), (None, "Cy", "Fox", True, "900556666"),
    ]) == {}
    assert found(spark, []) == {}


def test_a_number_that_many_records_carry(spark):
    rows = [(f"p{i:04}", f"n{i}", "x", True, "900000000") for i in range(2000)]
    assert set(found(spark, rows).values()) == {("p0000", 2000)}
