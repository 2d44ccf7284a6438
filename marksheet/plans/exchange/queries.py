"""Entry points for running exports, restores and database loads on a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from marksheet.plans import open_output_store
from marksheet.plans.exchange import consolidate, export, restore
from marksheet.schema.sheet import PASSED
from marksheet.sources.dataset import Dataset

# One representative sheet column for each kind of value an export must encode.
_PREVIEW_COLUMNS = (
    "cod_unic_candidat",
    "unitate_siiir",
    "clasa",
    "observatii",
    "nota_ea",
    "medie",
)


def restore_sql_scripts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Restore each archived SQL script atomically and return the restored exam results."""
    scripts = Dataset(spark, folder).read("sql_scripts")
    archive = restore.restore_archive(
        scripts, open_output_store(spark, output, "archive")
    )
    return restore.archived_results(archive)


def consolidate_archives(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Consolidate archived SQL scripts into one set of five tables with new IDs and return the exam results."""
    store = open_output_store(spark, output, "consolidated")
    consolidate.consolidate(Dataset(spark, folder).read("sql_scripts"), store)
    return consolidate.read_consolidated_results(store)
