"""Typed positional CSV scans: quoted and plain dialects, NULL versus '', failures."""

import pytest

from strata import schemas
from strata.sources.csv import read_csv


def write(folder, name, text):
    path = f"{folder}/{name}"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_quoted_round_trip(spark, scratch):
    text = ('id,cat,subcat,maintenance\n'
            '"A_1","Bikes, road","",\n'
            '"A_2"," tab\there ","say ""hi""","No\r"\n'
            ',"España",," Yes"\n')
    path = write(scratch, "cats.csv", text)
    rows = read_csv(spark, path, schemas.bronze_schema("erp_px_cat_g1v2"), quoted=True).collect()
    assert [tuple(r) for r in rows] == [
        ("A_1", "Bikes, road", "", None),
        ("A_2", " tab\there ", 'say "hi"', "No\r"),
        (None, "España", None, " Yes"),
    ]


def test_line_ends_inside_quotes_survive(spark, scratch):
    text = 'id,cat,subcat,maintenance\n"A_1","two\nlines","cr\rlf\r\n,","Yes"\n"A_2",,"","\n"\n'
    path = write(scratch, "lines.csv", text)
    df = read_csv(spark, path, schemas.bronze_schema("erp_px_cat_g1v2"), quoted=True, multiline=True)
    assert [tuple(r) for r in df.collect()] == [
        ("A_1", "two\nlines", "cr\rlf\r\n,", "Yes"), ("A_2", None, "", "\n")]


def test_plain_keeps_quotes_and_spaces(spark, scratch):
    text = 'cid,cntry\n CS-1 ,"US\nCS2,\n'
    path = write(scratch, "loc.csv", text)
    rows = read_csv(spark, path, schemas.bronze_schema("erp_loc_a101"), quoted=False).collect()
    assert [tuple(r) for r in rows] == [(" CS-1 ", '"US'), ("CS2", None)]


def test_malformed_line_fails(spark, scratch):
    text = "cid,bdate,gen\nCS1,2020-01-01,F\nCS2,not-a-date,M\n"
    path = write(scratch, "bad.csv", text)
    with pytest.raises(Exception):
        read_csv(spark, path, schemas.bronze_schema("erp_cust_az12")).collect()
    text = "cid,cntry\nCS1,US,extra\n"
    path = write(scratch, "wide.csv", text)
    with pytest.raises(Exception):
        read_csv(spark, path, schemas.bronze_schema("erp_loc_a101")).collect()
    text = "cid,bdate,gen\nCS1,2020-01-01\n"
    path = write(scratch, "narrow.csv", text)
    with pytest.raises(Exception):
        read_csv(spark, path, schemas.bronze_schema("erp_cust_az12")).collect()
    text = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales," \
           "sls_quantity,sls_price\nSO1,P1,1.5,20240101,20240102,20240103,10,1,10\n"
    path = write(scratch, "decimal.csv", text)
    with pytest.raises(Exception):
        read_csv(spark, path, schemas.bronze_schema("crm_sales_details")).collect()
