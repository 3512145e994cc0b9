"""Jobs that publish tables derived from the stock workbook."""

from pyspark.sql import DataFrame, SparkSession

from quaybook.operators import sketches, stock
from quaybook.sources.output import Output
from quaybook.sources.tables import Tables


def stock_onhand_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate all stock sheets into one row per case with its on-hand status.

    Publishes `onhand_summary`, `status_counts` and `analysis_rows`, which holds the trend and monthly sheets.
    """
    tables = Tables(spark, data_dir)
    tables.require("stock_rows")
    stock_df = tables.read("stock_rows")
    output = Output(spark, out_dir, "stock-summary")
    written = output.write_all(
        {
            "onhand_summary": stock.onhand_summary(stock_df),
            "analysis_rows": stock.analysis_rows(stock_df),
        }
    )
    output.write("status_counts", stock.status_counts(written["onhand_summary"]))
    return written["onhand_summary"]


def approx_stock_cases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct count of stocked SKUs per warehouse and month, with totals over each dimension.

    Publishes `sku_sketches`, which supports estimates for any other month range without rescanning the stock rows.
    """
    sketches_df = sketches.stock_sketches(Tables(spark, data_dir).read("stock_rows"))
    return sketches.distinct_stocked_skus(
        Output(spark, out_dir, "stock-sketches").write("sku_sketches", sketches_df)
    )
