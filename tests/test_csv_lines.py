"""Parsing raw CSV export lines: quoting, short and long lines, line endings, checks."""

from __future__ import annotations

from salesmart.operators.cleaning import clean_transactions
from salesmart.sources import csv_lines

HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"


def _lines(spark, texts, file_name="export_0000.csv"):
    rows = [(i, file_name, i + 1, t) for i, t in enumerate([HEADER, *texts])]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def test_fields_follow_csv_quoting(spark):
    # Made-up export lines covering quoting, padding, empties and bad numbers.
    texts = [
        '1,A,"TRAY, OAK",2,2021-01-01 10:00:00,2.5,10.0,UK',
        '2,A,"",2,2021-01-01 10:00:00,2.5,,UK',
        '3,A,,2,2021-01-01 10:00:00,3 x,10.0,UK',
        '4,A,"SAY ""HI""",2,2021-01-01 10:00:00,2.5,10.0,UK\r',
        '5,A," PAD ",2,2021-01-01 10:00:00,2.5,10.0',
        '6,A,X,2,2021-01-01 10:00:00,2.5,10.0,UK,extra,extra',
        ',A,X,2,2021-01-01 10:00:00,2.5,10.0,UK',
        "",
        "\r",
    ]
    rows = {r.invoice: r for r in csv_lines.parse_invoice_lines(_lines(spark, texts)).collect()}
    assert len(rows) == 7
    assert rows["1"].description == "TRAY, OAK" and rows["1"].price == 2.5 and rows["1"].customer_id == 10.0
    assert rows["2"].description == "" and rows["2"].customer_id is None
    assert rows["3"].description is None and rows["3"].price is None and rows["3"].customer_id == 10.0
    assert rows["4"].description == 'SAY "HI"' and rows["4"].country == "UK"
    assert rows["5"].description == " PAD " and rows["5"].country is None
    assert rows["6"].country == "UK"
    assert rows[None].stock_code == "A"
    assert rows["1"].source_file == "export_0000.csv" and rows["1"].quantity == "2"


def test_malformed_line_reasons(spark):
    texts = [
        "1,A,X,2,2021-01-01 10:00:00,2.5,10.0,UK",
        "2,A,X,2,2021-01-01 10:00:00,2.5,10.0",
        '3,A,"OPEN,2,2021-01-01 10:00:00,2.5,10.0,UK',
        "4,A,X,2.7,2021-01-01 10:00:00,2.5,10.0,UK",
        "5,A,X,2,2021-01-01 10:00:00,,10.0,UK",
        "6,A,X,2,2021-01-01 10:00:00,2.5,ten,UK",
        "7,A,X,12 ,2021-01-01 10:00:00,2.5,,UK",
        "8,A,X,-2,7/3/2023 9:05,2.5,,UK",
        '9,A,12" RULER,2,2021-01-01 10:00:00,2.5,10.0,UK',
        '10,A,"DONE"x,2,2021-01-01 10:00:00,2.5,10.0,UK',
    ]
    got = {r.line_no: r.reason for r in csv_lines.malformed_lines(_lines(spark, texts)).collect()}
    assert got == {
        3: "field_count", 4: "field_count", 5: "bad_quantity", 6: "bad_price", 7: "bad_customer", 8: "bad_quantity",
    }


def test_type_inference(spark):
    texts = [
        "1,85123A,X,2,2021-01-01 10:00:00,2.5,10.0,UK",
        "2,85123,Y,3000000000,2021-02-28 10:00:00,3,,UK",
    ]
    got = {r.column_name: r.data_type for r in csv_lines.infer_column_types(_lines(spark, texts)).collect()}
    assert got == {
        "Invoice": "int", "StockCode": "string", "Description": "string", "Quantity": "bigint",
        "InvoiceDate": "timestamp", "Price": "double", "Customer ID": "double", "Country": "string",
    }


def test_csv_bronze_cleans_like_typed_bronze(spark):
    texts = [
        "1,A,X ,2.7,2021-01-01 10:00:00,2.5,10.0,UK",
        "1,A,X ,2.7,2021-01-01 10:00:00,2.5,10.0,UK",
        "2,A,X,0.5,2021-01-01 10:00:00,2.5,10.0,UK",
        "3,A,X,x,2021-01-01 10:00:00,2.5,10.0,UK",
        "4,A,X,5,2021-02-30 10:00:00,2.5,10.0,UK",
    ]
    silver = clean_transactions(csv_lines.parse_invoice_lines(_lines(spark, texts))).collect()
    got = sorted((r.invoice, r.quantity, r.description, r.invoice_date is None) for r in silver)
    assert got == [("1", 2, "X", False), ("4", 5, "X", True)]


def test_csv_files_land_with_their_names_and_without_headers(spark, scratch_dir):
    from pathlib import Path

    from salesmart.plans import jobs

    # Made-up export files: quoted comma, padding, missing and quoted empty fields, blank lines, line endings and an odd control character.
    folder = Path(f"{scratch_dir}/in")
    folder.mkdir()
    header = HEADER.encode() + b"\r\n"
    tray, pad = b'1,A,"TRAY, OAK",2,2021-01-01 10:00:00,2.5,10.0,UK\r\n', b'2,B," PAD ",x,2021-01-01 10:00:00,3 x,,UK\n'
    (folder / "export +1 é%.csv").write_bytes(header + tray + b"\r\n\n" + pad + '3,"",é\x01é,"",,, 7.0 ,""\n'.encode())
    rows = {r.invoice: r for r in jobs.ingest_csv_files(spark, str(folder), f"{scratch_dir}/bronze").collect()}
    time = "2021-01-01 10:00:00"
    assert {k: tuple(r)[1:] for k, r in rows.items()} == {
        "1": ("A", "TRAY, OAK", "2", time, 2.5, 10.0, "UK", "export +1 é%.csv"),
        "2": ("B", " PAD ", "x", time, None, None, "UK", "export +1 é%.csv"),
        "3": (None, "é\x01é", None, None, None, 7.0, None, "export +1 é%.csv"),
    }
    (folder / "export_two.csv").write_bytes(header + tray)
    more = jobs.ingest_csv_files(spark, str(folder), f"{scratch_dir}/bronze").collect()
    assert [r for r in more if r.source_file == "export_two.csv"][0].invoice == "1"
    assert {r.invoice: r for r in more if r.source_file != "export_two.csv"} == rows
    assert [r.invoice for r in clean_transactions(spark.read.parquet(f"{scratch_dir}/bronze")).collect()] == ["1"]


def test_parse_agrees_with_python_csv_reader(spark):
    import csv

    from conftest import data_root

    for folder in ("sf0.001", "odd"):
        lines = spark.read.parquet(str(data_root() / folder / "invoice_csv.parquet"))
        parsed = {r.line_id: r for r in csv_lines.data_lines(lines).select("line_id", "fields").collect()}
        raw = {r.line_id: r.line for r in lines.where("line_no <> 1").collect()}
        checked = 0
        for line_id, text in raw.items():
            text = text[:-1] if text.endswith("\r") else text
            if text == "" or line_id not in parsed:
                assert text == "" and line_id not in parsed
                continue
            if text.count('"') % 2:
                continue
            expected = next(csv.reader([text]))
            got = parsed[line_id].fields
            assert len(got) == len(expected), text
            for g, e in zip(got, expected):
                assert (g or "") == e, text
            checked += 1
        assert checked > 0.9 * len(raw)


def test_long_unclosed_and_continued_quotes(spark):
    # Made-up damaged lines.
    texts = [
        '1,A,"' + "x" * 100_000 + '",2,2021-01-01 10:00:00,2.5,10.0,UK',
        '2,A,"OPEN, ""wide"",2,2021-01-01 10:00:00,2.5,10.0,UK',
        '3,A,"DONE"x,2,2021-01-01 10:00:00,2.5,10.0,UK',
    ]
    fields = [r.fields for r in csv_lines.data_lines(_lines(spark, texts)).orderBy("line_no").collect()]
    assert [len(f) for f in fields] == [8, 3, 8]
    assert fields[0][2] == "x" * 100_000
    assert fields[1][2] == 'OPEN, "wide",2,2021-01-01 10:00:00,2.5,10.0,UK'
    assert fields[2][2:4] == ["DONEx", "2"]
