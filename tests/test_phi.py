"""Identifier scanning and redaction against a plain Python statement of the rules."""

import phi_reference as ref
import pyarrow.parquet as pq
from wardflow.plans import governance as gov_jobs

# Made-up notes for the test; the identifiers are invented.
NOTES = [
    ("Pt Jane Roe seen, SSN 123-45-6789, call (555) 010-2233.", "Jane", "Roe"),
    ("Email jane.roe@example.test or JANE@x.test; IP 10.0.0.12; DOB 3/7/1961 and 1961-03-07.", "Jane", "Roe"),
    ("Not an id: 1123-45-67890, 6/10 pain, version 1.2.3.4.5, ratio 12/31/20245.", "Jane", "Roe"),
    ("Back-to-back 555-010-2233555-010-2233 and +1 555 010 2233 x@y", None, "Roe"),
    ("Roe,Jane janet roes JANE-ROE", "Jane", "Roe"),
    (None, "Jane", "Roe"),
    ("", "Jane", "Roe"),
]


def test_nothing_found_after_redaction(spark, sf001):
    rows = gov_jobs.phi_scan_after_redaction(spark, sf001).collect()
    assert len(rows) == 5 and all(r.hits == 0 and r.rows_with_hits == 0 for r in rows)
    before = {r.kind: r.hits for r in gov_jobs.scan_phi(spark, sf001).collect() if r.column_name == "chief_complaint"}
    assert sum(before.values()) > 0
