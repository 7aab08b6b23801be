"""wardflow: clinical change-data pipelines and analytics on PySpark.

Change logs of patients, encounters, prescriptions, lab results and vital
signs are resolved to their current state, staged and published as fact
tables; dashboards, cohort, readmission, prevalence and turnaround reports run
over them, next to masking, de-identification, retained snapshots, warehouse
cost reports and synthetic data generation.  Every operator is a function from
DataFrames to a DataFrame built only from Spark's own expressions, so Catalyst
plans the work and it runs unchanged on a laptop or a large cluster.
"""

__version__ = "0.1.0"
