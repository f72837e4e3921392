"""Test column mapping, file I/O and the shared checkpoint directory."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfloom import jobs
from shelfloom.sources import schemas
from shelfloom.sources.csv_files import read_export, read_sheet, write_csv
from shelfloom.sources.tables import Tables
from shelfloom.workspace import materialize, get_shared_folder
from tests.comparing import assert_same_rows, index_rows_by_key
from tests.sheets import to_arrow_table, make_wholesale_line

UTF8_BOM = b"\xef\xbb\xbf"


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    titles = [
        'a,"b"',
        "line\nbreak",
        "both\r\nkinds",
        "lone\rreturn",
        " padded ",
        "back\\",
        "#1",
    ]
    titles += ['\\"', "😀" * 5000, None]
    timestamps = [datetime(2025, 11, 1, 9, 5, 0, i) for i in range(len(titles))]
    schema = "title string, seen timestamp_ntz"
    df = spark.createDataFrame(
        pa.table({"title": titles, "seen": timestamps}), schema
    ).repartition(2)
    write_csv(df, str(tmp_path / "out"))
    part_files = list((tmp_path / "out").glob("*.csv"))
    assert len(part_files) == 2
    assert all(
        file.read_bytes().startswith(UTF8_BOM + b"title,seen\n") for file in part_files
    )
    assert_same_rows(read_export(spark, str(tmp_path / "out"), schema), df)


@pytest.mark.parametrize("mark", [b"", UTF8_BOM])
def test_bom_is_optional_and_empty_string_is_null(spark, tmp_path, mark):
    (tmp_path / "one.csv").write_bytes(mark + 'id,name\n1,面膜\n2,""\n'.encode())
    df = read_export(spark, str(tmp_path / "one.csv"), "id int, name string")
    assert [tuple(row) for row in df.collect()] == [(1, "面膜"), (2, None)]


def test_columns_with_unrecognized_headers_are_mapped_by_position(spark, tmp_path):
    table = to_arrow_table("channel_lines", [make_wholesale_line(qty="3", amount="30")])
    renamed = table.rename_columns([f"第{i}列" for i in range(table.num_columns)])
    pq.write_table(renamed, tmp_path / "channel_lines.parquet")
    (row,) = jobs.clean_channel_lines(spark, str(tmp_path)).collect()
    assert (row.order_id, row.city, row.qty, row.amount) == ("W1", "一市", 3, 30)


def test_csv_rows_are_numbered_in_file_order(spark, tmp_path):
    csv_dir = tmp_path / "product_catalog.csv"
    csv_dir.mkdir()
    header = "编号,名称,小类,大类,单价\r\n"
    (csv_dir / "1.csv").write_text(
        f'{header}X1,"早,\n先",面膜,护肤,5元\r\n', "utf-8-sig"
    )
    (csv_dir / "2.csv").write_text(
        header + "X2,乙,面霜,护肤,7\r\n" + "X1,晚,,,9\r\n" * 99, "utf-8"
    )
    raw_df = Tables(spark, str(tmp_path)).raw(schemas.PRODUCT_CATALOG)
    assert sorted(index_rows_by_key(raw_df, "row_no")) == list(range(1, 102))
    products = index_rows_by_key(
        jobs.clean_products(spark, str(tmp_path)), "product_id"
    )
    assert {key: row.list_price for key, row in products.items()} == {"X1": 5, "X2": 7}


@pytest.mark.parametrize(("last", "is_split"), [("a,b", True), ("a\nb", False)])
def test_csv_is_splittable_unless_it_has_multiline_fields(
    spark, tmp_path, last, is_split
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    names = [*(f'面膜 "{i}"' for i in range(300)), last]
    escaped_names = (name.replace('"', '""') for name in names)
    lines = [
        '"编号",名称,小类,大类,单价',
        *(f'X1,"{name}",,"",5' for name in escaped_names),
    ]
    path = tmp_path / "product_catalog.csv"
    path.write_text("\r\n".join(lines), "utf-8-sig")
    assert (read_sheet(session, str(path)).rdd.getNumPartitions() > 1) == is_split
    raw_df = Tables(session, str(tmp_path)).raw(schemas.PRODUCT_CATALOG)
    assert sorted(raw_df.select("row_no", "product_name").collect()) == list(
        enumerate(names, 1)
    )


def test_typed_csv_columns_parse_formatted_dates_and_numbers(spark, tmp_path):
    lines = [
        "日期,编号,标题,价格,销量,评论,店名",
        '2025/11/3 9:05,L1,面膜,5,"1,200.0",,甲店',
    ]
    (tmp_path / "listing_snapshots.csv").write_text("\n".join(lines), "utf-8")
    (row,) = Tables(spark, str(tmp_path)).raw(schemas.LISTING_SNAPSHOTS).collect()
    assert (str(row.snapshot_date), row.sale_count, row.comment_count) == (
        "2025-11-03",
        1200,
        None,
    )


def test_price_sheet_error_lists_missing_required_columns(spark, tmp_path):
    table = to_arrow_table("price_uploads", [{"product_id": "M1"}]).drop_columns(
        ["category", "stock"]
    )
    pq.write_table(table, tmp_path / "price_uploads.parquet")
    with pytest.raises(schemas.SheetError, match="category, stock"):
        jobs.discount_plan(spark, str(tmp_path))


def test_price_sheet_allows_missing_optional_columns(spark, tmp_path):
    table = to_arrow_table(
        "price_uploads", [{"product_id": "M1", "price": "100", "stock": 5000}]
    )
    table = table.drop_columns(["total_qty", "is_bundle"])
    pq.write_table(table, tmp_path / "price_uploads.parquet")
    (row,) = jobs.discount_plan(spark, str(tmp_path)).collect()
    assert (row.rate, row.demand) == (0.7, pytest.approx(1000 / 365 * 30 * 1.45))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="retail_orders"):
        jobs.daily_refund_trend(spark, str(tmp_path))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(10)).inputFiles()
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
