"""CSV export of the catalog, header-and-inference CSV reads, and image labelling."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from stormcast.functions.coerce import CATALOG_TIME_FORMAT
from stormcast.schemas import CATALOG_NAMES
from stormcast.session import new_run_id, ship_code_to_workers, warehouse_root
from stormcast.sources.landing import landed_records
from stormcast.sources.tables import append_table, read_table

# CSV layout shared by export and re-reading: quote only where needed, double
# quotes inside quotes, NULL as an empty field, empty text as "", no trimming.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": CATALOG_TIME_FORMAT, "timestampFormat": CATALOG_TIME_FORMAT,
}


def export_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as CSV files, each starting with a header line."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def exported_lines(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Data lines of the CSV files at ``path`` (header lines excluded), as ``line``."""
    header = ",".join(columns)
    return spark.read.text(path).filter(F.col("value") != header).select(F.col("value").alias("line"))


def catalog_csv_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the catalog as CSV in the warehouse; return the data lines written."""
    path = os.path.join(warehouse_root(spark), "catalog_csv")
    export_csv(read_table(spark, root, "event_catalog").select(*CATALOG_NAMES), path)
    return exported_lines(spark, path, CATALOG_NAMES)


def read_inferred_csv(spark: SparkSession, paths: str | list[str], time_column: str | None = "time_utc",
                      time_format: str = CATALOG_TIME_FORMAT) -> DataFrame:
    """Read CSV files with a header line, inferring column types; parse ``time_column``.

    The named time column becomes ``timestamp_ntz`` whatever was inferred
    (unparsable text gives NULL).
    """
    df = (spark.read.option("header", "true").option("inferSchema", "true").option("quote", '"')
               .option("escape", '"').option("mode", "PERMISSIVE").csv(paths))
    if time_column and time_column in df.columns:
        parsed = F.try_to_timestamp(F.col(time_column).cast("string"), F.lit(time_format)).cast("timestamp_ntz")
        df = df.withColumn(time_column, parsed)
    return df


# ------------------------------------------------------------- image labels

Labeller = Callable[[str], Sequence[str]]


def label_images(uris: DataFrame, make_labeller: Callable[[], Labeller], uri_col: str = "uri") -> DataFrame:
    """Label every image URI with a caller-supplied labelling client.

    ``make_labeller`` is called once per partition (so a client connection is
    built once per task, not per row); the client maps a URI to its labels.
    Output: ``image_location`` and ``labels``, the labels joined by ", "
    (the empty string when there are none).
    """
    ship_code_to_workers()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labeller = make_labeller()
        for batch in batches:
            labels = [", ".join(labeller(u)) if u is not None else "" for u in batch[uri_col]]
            yield pd.DataFrame({"image_location": batch[uri_col], "labels": labels})
    return uris.select(uri_col).mapInPandas(run, "image_location string, labels string")


def image_uris(lines: DataFrame, folder: str = "images") -> DataFrame:
    """One row per listed image URI (every line of the latest image-list deliveries)."""
    records = landed_records(lines, folder, latest_only=True, skip_header=False)
    return records.select(F.trim("value").alias("uri")).filter(F.col("uri") != "")


def image_label_enrich(spark: SparkSession, lines: DataFrame, make_labeller: Callable[[], Labeller],
                       table_path: str) -> DataFrame:
    """Label the landed image lists and append the results to the label table."""
    labelled = label_images(image_uris(lines), make_labeller)
    return append_table(labelled, table_path, new_run_id())


def image_label_enrich_to_warehouse(spark: SparkSession, root: str,
                                    make_labeller: Callable[[], Labeller]) -> DataFrame:
    """Label the image lists under ``root`` into the warehouse label table."""
    return image_label_enrich(spark, read_table(spark, root, "landing_lines"), make_labeller,
                              os.path.join(warehouse_root(spark), "image_labels"))
