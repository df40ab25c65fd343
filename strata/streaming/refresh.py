"""Gold from streamed silver: sales and customers arrive as streams, the other tables are loaded whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from strata import schemas
from strata.operators.erasure import without_erased
from strata.plans import loads
from strata.sources.warehouse import Warehouse, WriteResult
from strata.streaming.customers import read_silver_customers, start_customer_records
from strata.streaming.sales import read_silver_sales, start_silver_sales


class StreamedSilver:
    """The silver tables of a warehouse whose sales and customers are fed by streams.

    Their segments and checkpoints lie under the warehouse's root, so a new process that opens the
    same warehouse resumes both streams.  A gold build reads what is committed when it starts; a
    customer who arrives after their sales lines is linked by the next build.
    """

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.folder = f"{wh.root}/streamed"

    def start_sales(self, source_dir: str, **options) -> StreamingQuery:
        """Start cleansing and appending arriving sales files; options as in `start_silver_sales`."""
        return start_silver_sales(self.wh.spark, source_dir, f"{self.folder}/sales",
                                  f"{self.folder}/sales-checkpoint", **options)

    def start_customers(self, source_dir: str, **options) -> StreamingQuery:
        """Start appending arriving customer files; options as in `start_customer_records`."""
        return start_customer_records(self.wh.spark, source_dir, f"{self.folder}/customers",
                                      f"{self.folder}/customers-checkpoint", **options)

    def tables(self) -> dict[str, DataFrame]:
        """All six silver tables, as a gold build reads them."""
        streamed = {"crm_sales_details": read_silver_sales(self.wh.spark, f"{self.folder}/sales"),
                    "crm_cust_info": read_silver_customers(self.wh.spark, f"{self.folder}/customers")}
        erased = loads.erasure_list(self.wh)
        if erased is not None:
            streamed = {t: without_erased(df, t, erased) for t, df in streamed.items()}
        return {t: streamed[t] if t in streamed else self.wh.table("silver", t) for t in schemas.TABLES}

    def refresh_gold(self) -> tuple[str, list[WriteResult]]:
        """Build gold from everything committed so far and publish it."""
        return loads.load_gold(self.wh, self.tables())


# Silver tables that no stream feeds.
LOADED_TABLES = tuple(t for t in schemas.TABLES if t not in ("crm_sales_details", "crm_cust_info"))
