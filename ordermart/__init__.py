"""ordermart: a PySpark library that turns raw online-marketplace records into an
analysis-ready star schema, reports over it, and takes in new order-entry records
in bulk or as a stream.

Layout:
    sources    reading and writing raw tables, CSV and Parquet
    functions  column expressions (time, money and score parsing, labels, distance)
    operators  reusable DataFrame operators (key filters, de-duplication, ranking,
               graph components, basket pairs, rolling windows, sampling, upserts)
    plans      the jobs: cleaned entities, fact tables, the star-schema build,
               reports, models and record intake
    streaming  Structured Streaming versions of intake, upsert and running totals
"""

__version__ = "0.1.0"
