"""Ready-to-run reports over a folder of the site's source tables.

Each ``run_*`` function takes ``(spark, tables_dir)`` and returns the report
as a DataFrame, using the parameters of the scheduled run in
:mod:`siteledger.runs.schedule`. The ``.sql`` files beside these modules state
the same results in plain SQL over the source tables and are used by the
test-suite to check the Spark plans.
"""
