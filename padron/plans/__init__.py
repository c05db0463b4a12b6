"""The school-registry configuration of the operators: build, reports, audits, ETL runs."""
