"""padron: a Spark engine for school-registry extracts.

It turns wide, messy delimited extracts into a checked dimensional model
(two dimensions and an enrolment fact) and reports on it. Everything is
written with the DataFrame API so the work is partitioned and shuffled by
Spark, whatever the size of the input.

Layout:

* ``padron.functions``  column expressions (missing tokens, number parsing,
  the two rounding rules, text repair);
* ``padron.operators``  generic DataFrame operators (header normalising,
  empty-row removal, gap-free numbering, newest row per key, null-safe
  lookup, constraint checks, profiling);
* ``padron.sources``    readers and writers (raw extract, stored warehouse,
  ordered and resumable loads, JDBC);
* ``padron.plans``      the school-registry configuration: cleaning, the
  warehouse build, the reports, audits and ETL runs;
* ``padron.streaming``  the Structured Streaming jobs.
"""

from padron.session import configure_session

__all__ = ["configure_session"]
