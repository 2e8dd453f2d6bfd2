"""The served table: one 32-bit daily total per customer and date."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.schemas import SERVED_SCHEMA, TOTAL_KEY
from tallylake.sources.dated_table import DatePartitionedTable
from tallylake.sources.tables import has_table, read_table, table_path


class ServedTable(DatePartitionedTable):
    """The served table at ``root``, created with a fixed schema on first load."""

    lookup_columns = ("customer_id",)

    def __init__(self, spark: SparkSession, root: str):
        if has_table(spark, root, "served_totals"):
            raise ValueError(
                f"{root} is a data folder, which is read-only; continue it in another location"
            )
        super().__init__(spark, root, SERVED_SCHEMA, TOTAL_KEY, "transaction_date")

    @classmethod
    def continuing(cls, spark: SparkSession, data_dir: str, root: str) -> "ServedTable":
        """Open the table at ``root``, initializing it from a data folder's ``served_totals`` if it does not exist."""
        table = cls(spark, root)
        table.take_over(table_path(data_dir, "served_totals"))
        return table


def read_served(spark: SparkSession, location: str) -> DataFrame:
    """Read all served rows from a ``ServedTable`` or from a data folder's ``served_totals``."""
    if has_table(spark, location, "served_totals"):
        return read_table(spark, location, "served_totals")
    table = ServedTable(spark, location)
    if not table.exists:
        raise FileNotFoundError(f"no served table at {location}")
    return table.read()
