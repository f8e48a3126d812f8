"""End-to-end jobs.

Every module offers transforms over DataFrames plus ``*_job(spark, root)``
functions that read the tables stored under ``root`` (one ``<name>.parquet``
per table), run the transform, write any sink under the session's warehouse
folder and return the resulting DataFrame.
"""
