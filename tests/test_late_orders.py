"""Orders dated well before their neighbours."""

import datetime as dt

from strata.plans.quality import late_orders


def test_order_number_with_outer_space_keeps_its_place(spark):
    first = dt.date(2020, 6, 1)
    rows = [(f"SO{i:02}", first + dt.timedelta(days=5 * (i - 1)), 10) for i in range(1, 13) if i != 9]
    rows.append((" SO09", dt.date(2020, 1, 5), 10))
    sales = spark.createDataFrame(rows, "sls_ord_num string, sls_order_dt date, sls_sales long")
    assert [tuple(r) for r in late_orders(sales).collect()] == [
        ("SO09", dt.date(2020, 1, 5), dt.date(2020, 7, 1), 178, 1, 10)]
