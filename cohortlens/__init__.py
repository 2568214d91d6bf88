"""Cohort conversion-rate attribution on Spark.

The package explains why the conversion rate of the newest camp cohort moved
against the cohorts before it.  It cubes enrolments over a catalogue of
dimension paths, rolls up history windows, scores every split with a
Jensen-Shannon style surprise, splits each slice's effect into a mix part and
a rate part, and drills down only under the slices that matter.  Everything
is expressed with DataFrame operations so Catalyst plans the work.

Layout:

- ``sources``    reading the enrolment snapshots and other tables, writing results
- ``functions``  column expressions (rates, divergence terms, truncation, text)
- ``operators``  DataFrame -> DataFrame building blocks (cleaning, cube, history,
                 evaluation, reason search, report, cohort and order analytics)
- ``plans``      whole jobs composed from operators (weekly report, backfill)
- ``streaming``  Structured Streaming jobs over the payment event feed
- ``queries``    one function per named query, taking ``(spark, base_dir)``
"""

from cohortlens.spec import AttributionSpec

__all__ = ["AttributionSpec"]
