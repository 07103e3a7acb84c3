"""Helpers that convert the tables in a data folder to the input formats the jobs expect."""

from pyspark.sql import DataFrame, SparkSession

from airshed.session import new_work_folder, run_concurrently
from airshed.sources.city_files import write_city_config, write_city_directory
from airshed.sources.landing import restore_landing
from airshed.sources.tables import read_table


def export_city_config(spark: SparkSession, data_dir: str) -> str:
    """Export the city config unchanged in its hand-maintained format (a JSON array) and return the path."""
    output_dir = new_work_folder(spark, "city-list")
    write_city_config(read_table(spark, data_dir, "city_config"), output_dir)
    return output_dir


def export_city_directory(spark: SparkSession, data_dir: str) -> str:
    """Export the city directory unchanged in its hand-maintained format (CSV with a header) and return the path."""
    output_dir = new_work_folder(spark, "city-directory")
    write_city_directory(read_table(spark, data_dir, "city_directory"), output_dir)
    return output_dir


def export_city_files(spark: SparkSession, data_dir: str) -> list[str]:
    return run_concurrently(
        spark,
        lambda: export_city_config(spark, data_dir),
        lambda: export_city_directory(spark, data_dir),
    )


def prepare_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived landing lines to a new landing folder and return its path."""
    landing_dir = new_work_folder(spark, "landing")
    restore_landing(read_table(spark, data_dir, "landing_lines"), landing_dir)
    return landing_dir


def read_model_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the warehouse model inputs: the processed readings and the city directory."""
    return read_table(spark, data_dir, "processed_readings"), read_table(
        spark, data_dir, "city_directory"
    )
