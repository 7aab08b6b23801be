"""Synthetic clinical tables generated as distributed Spark jobs.

Every random draw is a hash of ``(seed, row key, field)`` turned into a
uniform number in [0, 1), so a row's values depend only on the seed and its
key, never on partitioning or the number of workers.  Names and contact
details are assembled from invented syllables and reserved number ranges
(SSN areas 900-999, phone exchange 555-01xx, ``example.test`` mail), so no
generated person is real.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions import dates

_TWO_53 = float(1 << 53)


def uniform(seed: int, key: Column, field: str) -> Column:
    """Uniform draw in [0, 1) from the hash of seed, row key and field name."""
    h = F.xxhash64(F.lit(int(seed)), key, F.lit(field))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def pick(values, u: Column) -> Column:
    """Element of a literal list chosen by a uniform draw."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(u * len(values)) + 1).cast("int"))


def weighted(choices: list[tuple[str, float]], u: Column) -> Column:
    """Category chosen by cumulative weights."""
    expr, acc = None, 0.0
    for value, w in choices[:-1]:
        acc += w
        expr = (F.when(u < acc, F.lit(value)) if expr is None else expr.when(u < acc, F.lit(value)))
    return expr.otherwise(F.lit(choices[-1][0]))


def poisson_cdf(mean: float, upto: int) -> list[float]:
    """P(X <= k) for k = 0 .. upto - 1 of a Poisson variable."""
    out, p, acc = [], math.exp(-mean), 0.0
    for k in range(upto):
        acc += p
        out.append(acc)
        p *= mean / (k + 1)
    return out


def clamped_poisson(mean: float, lo: int, hi: int, u: Column) -> Column:
    """Poisson count by inverse CDF, clamped to [lo, hi]."""
    cdf = F.array(*[F.lit(c) for c in poisson_cdf(mean, hi)])
    k = F.size(F.filter(cdf, lambda c: c < u))
    return F.greatest(F.lit(lo), F.least(F.lit(hi), k)).cast("int")


def clamped_poisson_mean(mean: float, lo: int, hi: int) -> float:
    """Expected value of a Poisson count clamped to [lo, hi]."""
    pmf, total, p = [], 0.0, math.exp(-mean)
    for k in range(hi):
        pmf.append(p)
        p *= mean / (k + 1)
    for k, pk in enumerate(pmf):
        total += min(max(k, lo), hi) * pk
    return total + hi * (1.0 - sum(pmf))


GENDERS = ("Male", "Female", "Other")
#: Invented name syllables; combinations are not meant to name real people.
NAME_STARTS = ("Ka", "Lo", "Mi", "Ta", "Re", "So", "Vi", "Da", "Ne", "Jo", "Ari", "Be", "Cy", "El", "Fa", "Gu")
NAME_ENDS = ("ren", "vix", "lan", "mira", "dor", "sel", "tin", "quo", "beth", "nard", "vel", "ris", "mont", "dell")
STREETS = ("Alder", "Birch", "Cedar", "Dogwood", "Elm", "Fir", "Hazel", "Juniper", "Laurel", "Maple", "Oak", "Willow")
CITIES = ("Northfield", "Riverton", "Lakeside", "Brookhaven", "Fairmont", "Glenwood", "Ashford", "Millbrook")
STATES = ("NY", "NJ", "CT", "CA", "TX", "IL", "MA", "PA", "FL", "OH")


def _name(seed: int, key: Column, field: str) -> Column:
    return F.concat(pick(NAME_STARTS, uniform(seed, key, field + "_a")),
                    pick(NAME_ENDS, uniform(seed, key, field + "_b")))


def _digits(seed: int, key: Column, field: str, width: int) -> Column:
    return F.lpad(F.floor(uniform(seed, key, field) * (10 ** width)).cast("bigint").cast("string"), width, "0")


def generate_patients(spark: SparkSession, n: int, seed: int, as_of: str) -> DataFrame:
    """``n`` patients shaped like the curated patient table.

    Ages are whole years 1 to 94 at ``as_of`` (so the calendar-year age is at
    most 95); records were created 365 to 3,650 days before ``as_of``.
    """
    ids = spark.range(int(n)).withColumnRenamed("id", "_n")
    key = F.col("_n")
    now = dates.ts(as_of)
    age_years = (F.lit(1) + F.floor(uniform(seed, key, "age") * 94)).cast("int")
    dob = F.date_sub(F.add_months(dates.as_of_date(as_of), -12 * age_years),
                     F.floor(uniform(seed, key, "dob_day") * 365).cast("int"))
    created_secs = (F.lit(365 * 86400) + uniform(seed, key, "created") * (3285 * 86400)).cast("bigint")
    created = F.timestamp_add("SECOND", -created_secs, now)
    first, last = _name(seed, key, "first"), _name(seed, key, "last")
    out = ids.select(
        F.format_string("PAT-%010d", key).alias("patient_id"),
        first.alias("first_name"), last.alias("last_name"),
        dob.alias("date_of_birth"),
        pick(GENDERS, uniform(seed, key, "gender")).alias("gender"),
        F.concat(F.lit("9"), _digits(seed, key, "ssn_a", 2), F.lit("-"), _digits(seed, key, "ssn_b", 2), F.lit("-"),
                 _digits(seed, key, "ssn_c", 4)).alias("ssn"),
        F.lower(F.concat(first, F.lit("."), last, key.cast("string"), F.lit("@example.test"))).alias("email"),
        F.concat(F.lit("(555) 01"), _digits(seed, key, "phone_a", 1), F.lit("-"), _digits(seed, key, "phone_b", 4)).alias("phone"),
        F.concat((F.lit(1) + F.floor(uniform(seed, key, "house") * 9999)).cast("int").cast("string"), F.lit(" "),
                 pick(STREETS, uniform(seed, key, "street")), F.lit(" St")).alias("address"),
        pick(CITIES, uniform(seed, key, "city")).alias("city"),
        pick(STATES, uniform(seed, key, "state")).alias("state"),
        _digits(seed, key, "zip", 5).alias("zip_code"),
        created.alias("created_at"),
        F.timestamp_add("SECOND", (uniform(seed, key, "updated") * created_secs).cast("bigint"), created).alias("updated_at"),
        F.lit(None).cast("timestamp_ntz").alias("deleted_at"),
    )
    return out


ENCOUNTER_TYPES = [("EMERGENCY", 0.15), ("INPATIENT", 0.10), ("OUTPATIENT", 0.60), ("TELEHEALTH", 0.15)]
#: Diagnosis codes with their descriptions, drawn together.
DIAGNOSES = (
    ("E11.9", "Type 2 diabetes mellitus without complications"),
    ("I10", "Essential (primary) hypertension"),
    ("J44.9", "Chronic obstructive pulmonary disease, unspecified"),
    ("E78.5", "Hyperlipidemia, unspecified"),
    ("J06.9", "Acute upper respiratory infection, unspecified"),
    ("M25.50", "Pain in unspecified joint"),
    ("R51", "Headache"),
    ("K21.9", "Gastro-esophageal reflux disease without esophagitis"),
    ("E66.9", "Obesity, unspecified"),
    ("F41.9", "Anxiety disorder, unspecified"),
)
COMPLAINTS = ("Follow-up visit", "Shortness of breath", "Chest discomfort", "Persistent cough", "Joint pain",
              "Headache for two days", "Fatigue", "Medication review", "Abdominal pain", "Dizziness")
#: Share of INPATIENT stays still open (admitted, no discharge).
ADMITTED_SHARE = 0.10


def generate_encounters(patients: DataFrame, seed: int, as_of: str, mean: float = 5) -> DataFrame:
    """Encounters for ``patients``: 1-20 per patient, Poisson with ``mean`` before clamping."""
    key = F.col("patient_id")
    now = dates.ts(as_of)
    per = patients.select("patient_id", "created_at",
                          clamped_poisson(mean, 1, 20, uniform(seed, key, "n_encounters")).alias("_k"))
    rows = per.select("patient_id", "created_at", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("_j"))
    ekey = F.concat_ws("#", F.col("patient_id"), F.col("_j").cast("string"))
    etype = weighted(ENCOUNTER_TYPES, uniform(seed, ekey, "type"))
    stay = (F.lit(2 * 3600) + uniform(seed, ekey, "stay") * (238 * 3600)).cast("bigint")
    # Acute visits start early enough for their stay to end by as_of.
    room = F.unix_seconds(now.cast("timestamp")) - F.unix_seconds(F.col("created_at").cast("timestamp"))
    room = F.when(etype.isin("INPATIENT", "EMERGENCY"), room - stay).otherwise(room)
    span = F.least(F.lit(730 * 86400).cast("bigint"), F.greatest(F.lit(0).cast("bigint"), room))
    edate = F.timestamp_add("SECOND", (uniform(seed, ekey, "date") * span).cast("bigint"), F.col("created_at"))
    acute = F.col("encounter_type").isin("INPATIENT", "EMERGENCY")
    still_in = (F.col("encounter_type") == "INPATIENT") & (uniform(seed, ekey, "admitted") < ADMITTED_SHARE)
    dx = F.element_at(F.array(*[F.struct(F.lit(c).alias("c"), F.lit(d).alias("d")) for c, d in DIAGNOSES]),
                      (F.floor(uniform(seed, ekey, "dx") * len(DIAGNOSES)) + 1).cast("int"))
    out = rows.select(
        "patient_id", "_j", ekey.alias("_key"),
        etype.alias("encounter_type"), edate.alias("encounter_date"),
        F.format_string("PROV-%04d", (1000 + F.floor(uniform(seed, ekey, "provider") * 9000)).cast("int")).alias("provider_id"),
        F.format_string("FAC-%03d", (100 + F.floor(uniform(seed, ekey, "facility") * 900)).cast("int")).alias("facility_id"),
        pick(COMPLAINTS, uniform(seed, ekey, "complaint")).alias("chief_complaint"),
        dx.alias("_dx"), stay.alias("_stay"))
    discharge = F.timestamp_add("SECOND", F.col("_stay"), F.col("encounter_date"))
    discharged = acute & ~still_in & (discharge <= now)
    return out.select(
        F.concat(F.lit("ENC-"), F.regexp_replace("patient_id", "^PAT-", ""), F.lit("-"),
                 F.lpad(F.col("_j").cast("string"), 2, "0")).alias("encounter_id"),
        "patient_id", "encounter_type", "encounter_date", "provider_id", "facility_id", "chief_complaint",
        F.col("_dx.c").alias("diagnosis_code"), F.col("_dx.d").alias("diagnosis_description"),
        F.when(discharged, discharge).alias("discharge_date"),
        F.when(discharged, F.lit("DISCHARGED")).when(acute, F.lit("ADMITTED")).otherwise(F.lit("ACTIVE")).alias("status"),
        F.col("encounter_date").alias("created_at"),
        F.coalesce(F.when(discharged, discharge), F.col("encounter_date")).alias("updated_at"),
        F.lit(None).cast("timestamp_ntz").alias("deleted_at"))


#: Lab tests: unit, normal range and critical threshold.
LAB_TESTS = (
    ("HBA1C", "Hemoglobin A1c", "%", 4.0, 5.6, 9.0),
    ("GLUCOSE", "Glucose", "mg/dL", 70.0, 100.0, 250.0),
    ("WBC", "White blood cell count", "K/uL", 4.5, 11.0, 20.0),
    ("HEMOGLOBIN", "Hemoglobin", "g/dL", 12.0, 16.0, 7.0),
    ("CREATININE", "Creatinine", "mg/dL", 0.6, 1.2, 3.0),
    ("ALT", "Alanine aminotransferase", "U/L", 7.0, 56.0, 200.0),
    ("CHOLESTEROL", "Total cholesterol", "mg/dL", 125.0, 200.0, 300.0),
    ("TROPONIN", "Troponin I", "ng/mL", 0.0, 0.04, 1.0),
)
FLAG_SHARES = [("NORMAL", 0.80), ("HIGH", 0.075), ("LOW", 0.075), ("CRITICAL", 0.05)]


def generate_labs(encounters: DataFrame, seed: int, mean: float = 3) -> DataFrame:
    """Lab results for non-telehealth ``encounters``: 1-8 distinct tests each."""
    tests = F.array(*[F.struct(F.lit(c).alias("code"), F.lit(n).alias("name"), F.lit(u).alias("unit"),
                               F.lit(lo).alias("lo"), F.lit(hi).alias("hi"), F.lit(t).alias("crit"))
                      for c, n, u, lo, hi, t in LAB_TESTS])
    e = encounters.filter(F.col("encounter_type") != F.lit("TELEHEALTH"))
    ekey = F.col("encounter_id")
    k = clamped_poisson(mean, 1, 8, uniform(seed, ekey, "n_labs"))
    ordered = F.transform(
        F.array_sort(F.transform(tests, lambda t: F.struct(
            F.xxhash64(F.lit(int(seed)), ekey, t["code"]).alias("h"), t.alias("t")))),
        lambda x: x["t"])
    chosen = e.select("encounter_id", "patient_id", "encounter_date", "provider_id",
                      F.explode(F.slice(ordered, F.lit(1), k)).alias("_t"))
    lkey = F.concat_ws("#", F.col("encounter_id"), F.col("_t.code"))
    flag = weighted(FLAG_SHARES, uniform(seed, lkey, "flag"))
    u = uniform(seed, lkey, "value")
    lo, hi, crit = F.col("_t.lo"), F.col("_t.hi"), F.col("_t.crit")
    value = (F.when(F.col("_flag") == "NORMAL", lo + u * (hi - lo))
             .when(F.col("_flag") == "HIGH", hi + u * (hi * 0.5))
             .when(F.col("_flag") == "LOW", lo * 0.5 + u * (lo * 0.5))
             .otherwise(F.least(hi * 1.5, crit) + u * F.abs(hi * 1.5 - crit)))
    tested = F.timestamp_add("SECOND", (uniform(seed, lkey, "test_lag") * 12 * 3600).cast("bigint"), F.col("encounter_date"))
    resulted = F.timestamp_add("SECOND", (F.lit(3600) + uniform(seed, lkey, "result_lag") * 47 * 3600).cast("bigint"),
                               F.col("test_date"))
    out = chosen.withColumn("_flag", flag).withColumn("test_date", tested)
    return out.select(
        F.concat(F.lit("LAB-"), F.regexp_replace("encounter_id", "^ENC-", ""), F.lit("-"), F.col("_t.code")).alias("lab_result_id"),
        "encounter_id", "patient_id",
        F.col("_t.code").alias("test_code"), F.col("_t.name").alias("test_name"),
        F.format_string("%.2f", value).alias("result_value"),
        F.col("_t.unit").alias("result_unit"),
        F.format_string("%s-%s", lo.cast("string"), hi.cast("string")).alias("reference_range"),
        F.when(F.col("_flag") != "NORMAL", F.col("_flag")).alias("abnormal_flag"),
        "test_date", resulted.alias("result_date"), "provider_id",
        F.col("test_date").alias("created_at"), resulted.alias("updated_at"),
        F.lit(None).cast("timestamp_ntz").alias("deleted_at"))


SEED_PROVIDERS = ("Dr. Avery Lorn", "Dr. Casey Venn", "Dr. Morgan Tull", "Dr. Riley Saxe", "Dr. Jordan Pell")
SEED_FACILITIES = ("Northfield General", "Riverton Medical Center", "Lakeside Clinic", "Brookhaven Hospital")
SEED_FLAGS = ("Normal", "High", "Low")


def generate_seed_tables(spark: SparkSession, n_p: int = 1000, n_e: int = 2500, n_l: int = 5000, seed: int = 7,
                         as_of: str = "2024-06-30 23:30:00") -> dict[str, DataFrame]:
    """Compliance-demo patients, encounters and labs with padded sequential ids.

    Picks are uniform from fixed lists; related fields (code and description,
    lab and its encounter's patient) are drawn together.
    """
    now = dates.ts(as_of)
    p = spark.range(1, int(n_p) + 1).withColumnRenamed("id", "_n")
    key = F.col("_n")
    pats = p.select(
        F.format_string("P%06d", key).alias("patient_id"),
        F.format_string("MRN%08d", key).alias("mrn"),
        _name(seed, key, "first").alias("first_name"), _name(seed, key, "last").alias("last_name"),
        F.date_sub(dates.as_of_date(as_of), (365 + F.floor(uniform(seed, key, "dob") * 30000)).cast("int")).alias("date_of_birth"),
        pick(GENDERS, uniform(seed, key, "gender")).alias("gender"),
        F.concat(F.lit("9"), _digits(seed, key, "ssn_a", 2), F.lit("-"), _digits(seed, key, "ssn_b", 2), F.lit("-"),
                 _digits(seed, key, "ssn_c", 4)).alias("ssn"),
        F.concat((F.lit(1) + F.floor(uniform(seed, key, "house") * 9999)).cast("int").cast("string"), F.lit(" "),
                 pick(STREETS, uniform(seed, key, "street")), F.lit(" St")).alias("address"),
        pick(CITIES, uniform(seed, key, "city")).alias("city"),
        pick(STATES, uniform(seed, key, "state")).alias("state"),
        _digits(seed, key, "zip", 5).alias("zip_code"),
        F.concat(F.lit("(555) 01"), _digits(seed, key, "phone_a", 1), F.lit("-"), _digits(seed, key, "phone_b", 4)).alias("phone"),
        F.format_string("patient%06d@example.test", key).alias("email"),
        now.alias("created_at"), F.lit("SEED_LOADER").alias("created_by"), now.alias("updated_at"))
    e = spark.range(1, int(n_e) + 1).withColumnRenamed("id", "_n")
    dx = F.element_at(F.array(*[F.struct(F.lit(c).alias("c"), F.lit(d).alias("d")) for c, d in DIAGNOSES]),
                      (F.floor(uniform(seed, key, "dx") * len(DIAGNOSES)) + 1).cast("int"))
    admitted = F.timestamp_add("SECOND", -(uniform(seed, key, "when") * 365 * 86400).cast("bigint"), now)
    los = F.round(F.lit(0.5) + uniform(seed, key, "los") * 9.5, 2)
    encs = e.select(
        F.format_string("E%06d", key).alias("encounter_id"),
        F.format_string("P%06d", (F.floor(uniform(seed, key, "patient") * n_p) + 1).cast("bigint")).alias("patient_id"),
        admitted.alias("encounter_date"),
        weighted(ENCOUNTER_TYPES, uniform(seed, key, "type")).alias("encounter_type"),
        pick(COMPLAINTS, uniform(seed, key, "complaint")).alias("chief_complaint"),
        dx["c"].alias("diagnosis_code"), dx["d"].alias("diagnosis_description"),
        pick(SEED_PROVIDERS, uniform(seed, key, "provider")).alias("provider_name"),
        pick(SEED_FACILITIES, uniform(seed, key, "facility")).alias("facility_name"),
        admitted.alias("admission_date"),
        F.timestamp_add("SECOND", (los * 86400).cast("bigint"), admitted).alias("discharge_date"),
        los.cast("decimal(5,2)").alias("length_of_stay_days"),
        F.round(F.lit(150.0) + uniform(seed, key, "charges") * 49850.0, 2).cast("decimal(10,2)").alias("total_charges"),
        F.lit("COMPLETED").alias("status"),
        now.alias("created_at"), F.lit("SEED_LOADER").alias("created_by"))
    lab_ids = spark.range(1, int(n_l) + 1).withColumnRenamed("id", "_n").select(
        "_n", (F.floor(uniform(seed, key, "encounter") * n_e) + 1).cast("bigint").alias("_e"))
    enc_keys = e.select(F.col("_n").alias("_e"),
                        F.format_string("E%06d", F.col("_n")).alias("encounter_id"),
                        F.format_string("P%06d", (F.floor(uniform(seed, F.col("_n"), "patient") * n_p) + 1).cast("bigint")).alias("patient_id"),
                        F.timestamp_add("SECOND", -(uniform(seed, F.col("_n"), "when") * 365 * 86400).cast("bigint"), now).alias("_when"))
    test = F.element_at(F.array(*[F.struct(F.lit(c).alias("code"), F.lit(n).alias("name"), F.lit(u).alias("unit"),
                                           F.lit(lo).alias("lo"), F.lit(hi).alias("hi")) for c, n, u, lo, hi, _ in LAB_TESTS]),
                        (F.floor(uniform(seed, key, "test") * len(LAB_TESTS)) + 1).cast("int"))
    labs = lab_ids.join(enc_keys, "_e").select(
        F.format_string("L%06d", key).alias("lab_result_id"), "encounter_id", "patient_id",
        test["name"].alias("test_name"), test["code"].alias("test_code"),
        F.format_string("%.2f", test["lo"] + uniform(seed, key, "value") * (test["hi"] - test["lo"]) * 1.5).alias("result_value"),
        test["unit"].alias("result_unit"),
        F.format_string("%s-%s", test["lo"].cast("string"), test["hi"].cast("string")).alias("reference_range"),
        pick(SEED_FLAGS, uniform(seed, key, "flag")).alias("abnormal_flag"),
        F.timestamp_add("SECOND", (uniform(seed, key, "lag") * 48 * 3600).cast("bigint"), F.col("_when")).alias("result_date"),
        pick(("Central Lab", "North Lab", "Reference Lab"), uniform(seed, key, "lab")).alias("performing_lab"),
        pick(SEED_PROVIDERS, uniform(seed, key, "orderer")).alias("ordering_provider"),
        F.lit("FINAL").alias("status"),
        now.alias("created_at"), F.lit("SEED_LOADER").alias("created_by"))
    return {"patients": pats, "encounters": encs, "lab_results": labs}


def dataset_summary(patients: DataFrame, encounters: DataFrame, labs: DataFrame) -> DataFrame:
    """Table sizes and mean children per parent, one row."""
    p = patients.agg(F.count(F.lit(1))).scalar()
    e = encounters.agg(F.count(F.lit(1))).scalar()
    lab = labs.agg(F.count(F.lit(1))).scalar()
    return patients.sparkSession.range(1).select(
        p.cast("bigint").alias("patients"), e.cast("bigint").alias("encounters"), lab.cast("bigint").alias("lab_results"),
        F.try_divide(e.cast("double"), p.cast("double")).alias("encounters_per_patient"),
        F.try_divide(lab.cast("double"), e.cast("double")).alias("labs_per_encounter"))
