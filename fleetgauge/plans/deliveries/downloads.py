"""Build a download manifest of the reports linked from fetched web pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.links import extract_links
from fleetgauge.sources.editions import publish
from fleetgauge.sources.tables import read_table


def pdf_download_manifest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each distinct PDF link with its file name and the number of pages that link to it."""
    links = extract_links(read_table(spark, input_dir, "link_pages"), suffix=".pdf")
    manifest = links.groupBy("link").agg(
        F.substring_index("link", "/", -1).alias("file_name"),
        F.count_distinct("url").alias("pages"),
    )
    return publish(spark, output_dir, "pdf_download_manifest", manifest)
