"""churnlens: subscription churn and retention analytics on Spark.

The package turns five raw tables of a subscription business (accounts,
subscription periods, feature usage, support tickets and cancellation events)
into cleaned tables, one feature row per account (the account master) and a
set of dashboard reports, all as DataFrame-to-DataFrame functions that run on
any Spark cluster.

Layout:

* ``functions``  column expressions shared by every job (rounding, exact sums,
  text cleaning, date parsing, labels).
* ``sources``    declared raw schemas, readers and writers.
* ``operators``  cleaning, rollups, account features, reports, data-quality
  profiles, insight tables and the churn model.
* ``plans``      the staged batch refresh (clean, master, reports, manifest)
  and the incremental master refresh.
* ``streaming``  Structured Streaming versions of the usage, ticket and churn
  aggregates.
"""

AS_OF_DEFAULT = "2025-12-31"
