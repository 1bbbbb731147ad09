"""Spark jobs for the operational data of a retail bank, an online shop, a hospital
and a warehouse: reports, batch procedures, change audits, data-quality checks,
bulk loading and streaming ingestion, all written with the DataFrame API.

Layout:
    sources/    declared table specs, typed readers and versioned table writers
    functions/  column expressions shared by the jobs (enumeration matching, exact percentages)
    operators/  the jobs themselves, as functions from DataFrames to DataFrames
    plans/      ready-made queries of the form (spark, data_dir) -> DataFrame
    streaming/  Structured Streaming forms of ingestion, audits and running aggregates
"""

AS_OF = "2027-01-01 00:00:00"
