"""Queries that rebuild tables from the cells of attached documents and extract numbered lots."""

from pyspark.sql import DataFrame, SparkSession

from tenderspark.jobs.capturing import save_document_tables
from tenderspark.operators import cells
from tenderspark.sources.tables import Tables
from tenderspark.storage import materialize, scratch_folder


def stitch_page_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return all cells, merging text that was split across page breaks."""
    return cells.stitch_page_cells(Tables(spark, folder).read("table_cells")).drop(
        "row_span", "col_span"
    )


def fill_merged_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Fill each grid position with the text of the cell that spans it."""
    return cells.fill_merged_cells(Tables(spark, folder).read("table_cells"))


def document_tables_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write each document's table to a CSV file and return the saved rows."""
    return save_document_tables(
        Tables(spark, folder).read("table_cells"),
        scratch_folder(spark, "document-tables"),
    )


def document_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Extract lots from each document's table, allowing for varying column headers."""
    tables = Tables(spark, folder)
    return cells.extract_table_lots(
        materialize(cells.concat_table_pages(tables.read("table_cells"))),
        tables.lookups,
    )
