"""Helpers for building test input directories. All data, including malformed values, is synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from shelfloom.sources import schemas

Rows = list[dict[str, Any]]

SHEETS = {
    sheet.name: sheet
    for sheet in vars(schemas).values()
    if isinstance(sheet, schemas.Sheet)
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build a sheet's Arrow table. Missing fields are null; ``row_no`` defaults to a 1-based index."""
    schema = pa.schema(
        {col: _ARROW_TYPES[dtype] for col, dtype in SHEETS[name].types.items()}
    )
    return pa.Table.from_pylist(
        [{"row_no": row_no, **row} for row_no, row in enumerate(rows, 1)], schema
    )


def write_sheets(data_dir: Path, **rows: Rows) -> str:
    """Write every sheet to ``data_dir`` as Parquet. Sheets not passed in are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SHEETS:
        pq.write_table(
            to_arrow_table(name, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_wholesale_line(**overrides: Any) -> dict[str, Any]:
    """Build a wholesale order line from valid defaults and the given field overrides."""
    return {
        "order_id": "W1",
        "order_date": "2025-06-01",
        "customer_id": "K1",
        "sales_region": "东区",
        "province": "甲省",
        "city": "一市",
        "product_id": "X1",
        "qty": "1",
        "unit_price": "10",
        "amount": "10",
        **overrides,
    }


_MONEY_VALUES = """
    0 0 0.005 0.1 0.3 2.345 2.355 10 25 49.99 50 50.01 80 100 100.01 200 500 1000 1000.01 10000.5
    999999 1000000 -5 -0.5 +7 12元 ¥1,200.50 1e3 1. .5 １２ 1234567890123 待定
""".split()
PROVINCES = "甲省 乙省 丙自治区 丁市 戊省 己省 庚省 辛省 壬省 ｚ省 𠮷省".split()
_SUBCATEGORIES = (
    "面膜 面霜 口红 牙膏 洗发水 精华 眼霜 粉底 香皂 纸巾 防晒 喷雾 ｚ类 𠮷类".split()
)
_TITLE_WORDS = """
    面膜 面贴 眼膜 眼霜 精华水 补水保湿 睫毛 隔离 BB bb 洁面 口红 礼盒 三件套 SeT 男士 控油祛痘
    𠮷 "限量", 很长的普通描述很长的普通描述很长的普通描述很长的普通描述很长的普通描述很长的普通描述
""".split()
_UPLOAD_HEADER = "订单编号,总金额,实付金额,收货地址,创建时间,付款时间"
_UPLOAD_LINES = [
    "U1,120,120,甲省,2025-11-01 10:00:00,2025-11-01 10:05:00",
    '"U""2",  ¥60 ,"1,200.5","乙省, 某街",2025/11/2 9:05,2025-11-1',
    "U3,1e3,,,2025-02-30,昨晚",
    "U4,10",
    "U5,1,1,甲省,2025-11-01,2025-11-01,多余,更多",
    'U6,1"0,1,甲省,,',
    ' "U7",1,1,甲省,,',
    '"U8,1,1',
    '"",,,,,',
    " \t",
    "",
]


class _RandomDataGenerator(random.Random):
    def key(self, values: list[str]) -> str | None:
        """Sample a skewed, possibly dirty key, forcing the first value a third of the time."""
        return self.cell(values[0] if self.random() < 1 / 3 else self.choice(values))

    def cell(self, value: str) -> str | None:
        dirty_values = [
            None,
            "",
            " \x85",
            f"{value} ",
            f"\xa0{value}\t",
            f"{value}{chr(0x3000)}",
        ]
        return self.choice(dirty_values) if self.random() < 0.12 else value

    def maybe(self, *values: Any) -> Any:
        return None if self.random() < 0.08 else self.choice(values)

    def money(self) -> str | None:
        return self.cell(self.choice(_MONEY_VALUES))

    def numbered(self, rows: Rows) -> Rows:
        """Duplicate some rows and assign unique, non-contiguous row numbers in random order."""
        rows = rows + self.choices(rows, k=len(rows) // 10)
        row_numbers = self.sample(range(1, 5 * len(rows)), len(rows))
        return [{**row, "row_no": row_no} for row, row_no in zip(rows, row_numbers)]


def generate_edge_case_sheets(seed: int = 1) -> dict[str, Rows]:
    """Generate small sheets with nulls, padding, boundary values, ties, duplicates and hot keys."""
    rng = _RandomDataGenerator(seed)
    product_ids = [f"X{i}" for i in range(985, 1020)] + [
        "X0999",
        f"X{10**25}",
        "x5",
        "XS-1",
        "X",
    ]
    listing_ids = [f"L{i}" for i in range(60)]
    return {
        "channel_lines": rng.numbered(
            [_generate_wholesale_line(rng, product_ids) for _ in range(700)]
        ),
        "product_catalog": rng.numbered(
            [_generate_product(rng, product_id) for product_id in product_ids[:-3] * 2]
        ),
        "retail_orders": rng.numbered([_generate_order(rng) for _ in range(700)]),
        "listing_snapshots": rng.numbered(
            [_generate_snapshot(rng, listing_ids) for _ in range(400)]
        ),
        "price_uploads": rng.numbered([_generate_offer(rng) for _ in range(200)]),
        "stock_counts": [
            {
                "product_id": rng.key(
                    product_ids + [f"TB-{listing_id}" for listing_id in listing_ids]
                ),
                "stock": rng.maybe(-3, 0, 2, 3, 30, 45, 90, 400, 5000),
                "last_restock": rng.maybe(date(2025, 10, 1), date(2025, 11, 1)),
            }
            for _ in range(200)
        ],
        "order_uploads": _generate_uploads(rng),
        "province_aliases": [
            {"short_name": "丙", "province": "丙自治区"},
            {"short_name": "丁 ", "province": "丁市"},
        ],
        "province_points": [
            {
                "province": name,
                "lon": rng.choice([72.9, 73, 135]),
                "lat": rng.choice([18, 54.1]),
            }
            for name in PROVINCES[:-2]
        ],
        "city_directory": [
            {
                "city_id": city_id,
                "province": rng.choice(PROVINCES),
                "city": rng.choice("一二三四"),
            }
            for city_id in range(40)
        ],
    }


def _generate_wholesale_line(
    rng: _RandomDataGenerator, product_ids: list[str]
) -> dict[str, Any]:
    day = rng.choice([date(2024, 11, 1), date(2025, 5, 1), date(2025, 9, 20)])
    day += timedelta(rng.randrange(62))
    date_strings = [str(day)] * 30 + [
        f"{day.year}/{day.month}-{day.day} 9:05",
        f"{day} 23:59:59",
    ]
    date_strings += [
        "2025-02-30",
        f"{day} 24:00",
        f"{day}T10:00",
        "1899-12-31",
        "2030-01-01",
    ]
    qty = rng.choice([1, 2, 3, 3, 5, 9, 20, 45])
    return {
        "order_id": rng.key([f"W{i}" for i in range(150)]),
        "order_date": rng.cell(rng.choice(date_strings)),
        "customer_id": rng.key([f"K{i}" for i in range(90)] + ["k1", "未知客户"]),
        "sales_region": rng.key(["东区", "东 区", "北区", "南区", "西区", "未知"]),
        "province": rng.key(PROVINCES),
        "city": rng.key(["一", "二", "三"]),
        "product_id": rng.key(product_ids),
        "qty": rng.cell(
            rng.choice([str(qty)] * 25 + ["0", "-2", "2.9999999", "3箱", "500"])
        ),
        "unit_price": rng.choice(["10", "10", rng.money()]),
        "amount": rng.choice(
            [str(10 * qty), str(10 * qty), str(20 * qty), rng.money()]
        ),
    }


def _generate_product(rng: _RandomDataGenerator, product_id: str) -> dict[str, Any]:
    return {
        "product_id": rng.cell(product_id),
        "product_name": rng.cell(f'商品 "{product_id}", 新装'),
        "subcategory": rng.cell(rng.choice(_SUBCATEGORIES)),
        "category": rng.cell(rng.choice(["护肤", "彩妆", "洗护", "面膜", "口腔"])),
        "list_price": rng.money(),
    }


def _generate_order(rng: _RandomDataGenerator) -> dict[str, Any]:
    created_at = datetime(2025, 11, 7) + timedelta(minutes=rng.randrange(4 * 24 * 60))
    delay = timedelta(seconds=rng.choice([-60, 0, 0.25, 300, 86_399, 86_400, 200_000]))
    address = rng.key([*PROVINCES, "丙", "丙\xa0某街 1号", "丁", "癸省 某街"])
    is_high_refund_province = address == "乙省"
    gross = rng.money()
    return {
        "order_id": rng.key([f"R{i}" for i in range(400)]),
        "gross": gross,
        "paid": (
            "10"
            if is_high_refund_province
            else rng.choice([gross, gross, "0", rng.money()])
        ),
        "address": address,
        "created_at": rng.maybe(created_at),
        "paid_at": rng.maybe(created_at + delay, created_at + delay, None),
        "refund": (
            "30"
            if is_high_refund_province
            else rng.choice(["0", "0", "0", gross, rng.money()])
        ),
    }


def _generate_snapshot(
    rng: _RandomDataGenerator, listing_ids: list[str]
) -> dict[str, Any]:
    return {
        "snapshot_date": rng.maybe(date(2025, 11, rng.randint(8, 16))),
        "listing_id": rng.key(listing_ids),
        "title": rng.cell(rng.choice(" \n\r").join(rng.sample(_TITLE_WORDS, 3))),
        "price": rng.money(),
        "sale_count": rng.maybe(-1, 0, 3, 9, 15, 1000, 1001, 9999, 10_000, 10_001),
        "comment_count": rng.maybe(-1, 0, 5, 20_000),
        "shop": rng.key([f"店{i}" for i in range(18)] + ["Unknown", "未知品牌"]),
    }


def _generate_offer(rng: _RandomDataGenerator) -> dict[str, Any]:
    return {
        **_generate_product(rng, f"M{rng.randrange(150)}"),
        "price": rng.money(),
        "stock": rng.maybe(-4, 0, 100, 397, 398, 420, 465, 464, 544, 9000),
        "total_qty": rng.maybe(-1, 0, 3650, 4999, 5000, 19_999, 20_000, 50_000, 50_001),
    }


def _generate_uploads(rng: _RandomDataGenerator) -> Rows:
    headers = [_UPLOAD_HEADER] * 4 + [
        f"{chr(0xFEFF)}{_UPLOAD_HEADER},备注",
        '付款时间," 订单编号 ",总金额,实付金额 ,收货地址,创建时间,总金额',
        "订单编号,收货地址",
        f'{_UPLOAD_HEADER},"备注',
        f"\n \n{_UPLOAD_HEADER}",
    ]
    csv_texts = [None, "", "\n", _UPLOAD_HEADER] + [
        rng.choice(["\n", "\r\n"]).join([header, *rng.choices(_UPLOAD_LINES, k=12)])
        for header in headers * 2
    ]
    metadata = {"file_name": "orders.csv", "uploaded_at": datetime(2025, 11, 3)}
    return [
        {"upload_id": upload_id, "csv_text": text, **metadata}
        for upload_id, text in enumerate(csv_texts)
    ]
