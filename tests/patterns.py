"""Synthetic tables with patterns for the models to learn, mixed with edge-case rows."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from typing import Any

from tests.sheets import PROVINCES, Rows, generate_edge_case_sheets, make_wholesale_line

# Maps each category to its typical order quantity and its subcategories, which are bought together.
_CATEGORIES = {
    "护肤": (200, ["面膜", "面霜", "精华", "眼霜"]),
    "彩妆": (20, ["口红", "粉底", "喷雾"]),
    "洗护": (80, ["洗发水", "香皂", "防晒"]),
    "口腔": (5, ["牙膏", "纸巾"]),
}
_EXCLUDED_PROVINCE_CATEGORIES = {("子省", "护肤"), ("丑省", "口腔")}


def generate_patterned_sheets(seed: int = 2) -> dict[str, Rows]:
    """Generate sheets where quantity depends on category, each basket has a single category,
    high-value orders are abandoned and refunded more often, and each listing has stable sales.
    """
    rng = random.Random(seed)
    products = [_generate_product(rng, index) for index in range(300)]
    patterned_sheets = {
        "product_catalog": products,
        "channel_lines": [
            row
            for index in range(1800)
            for row in _generate_basket(rng, index, products)
        ],
        "retail_orders": [_generate_order(rng, index) for index in range(3000)],
        "listing_snapshots": [
            row
            for index in range(200)
            for row in _generate_listing_snapshots(rng, index)
        ],
    }
    sheets = generate_edge_case_sheets()
    for name, rows in patterned_sheets.items():
        edge_case_rows = sheets[name][: len(rows) // 20]
        sheets[name] = edge_case_rows + [
            {**row, "row_no": row_no} for row_no, row in enumerate(rows, 10_000)
        ]
    return sheets


def _generate_product(rng: random.Random, index: int) -> dict[str, Any]:
    category = rng.choice(list(_CATEGORIES))
    return {
        "product_id": f"X{index}",
        "product_name": f"商品{index}",
        "subcategory": rng.choice(_CATEGORIES[category][1]),
        "category": category,
        "list_price": str(rng.randint(20, 60)),
    }


def _generate_basket(rng: random.Random, index: int, products: Rows) -> Rows:
    provinces = ["子省", "丑省", *PROVINCES]
    (province,) = rng.choices(provinces, _decreasing_weights(provinces))
    category = rng.choice(
        [
            name
            for name in _CATEGORIES
            if (province, name) not in _EXCLUDED_PROVINCE_CATEGORIES
        ]
    )
    category_products = [
        product for product in products if product["category"] == category
    ]
    order = {
        "order_id": f"P{index}",
        "order_date": str(date(2024, 1, 1) + timedelta(rng.randrange(690))),
        "customer_id": f"{province}{rng.randrange(20)}",
        "province": province,
    }
    lines = []
    for product in rng.choices(
        category_products, _decreasing_weights(category_products), k=3
    ):
        qty = round(_CATEGORIES[category][0] * rng.uniform(0.8, 1.2))
        price = product["list_price"]
        line_fields = {
            "qty": str(qty),
            "unit_price": price,
            "amount": str(qty * int(price)),
        }
        lines.append(
            make_wholesale_line(
                **order, **line_fields, product_id=product["product_id"]
            )
        )
    return lines


def _decreasing_weights(choices: list) -> list[float]:
    return [1 / (rank + 2) for rank in range(len(choices))]


def _generate_order(rng: random.Random, index: int) -> dict[str, Any]:
    gross = rng.randint(10, 1000)
    delay_hours = rng.choice([0.1, 0.2, 30])
    created_at = datetime(2025, 10, 1) + timedelta(minutes=rng.randrange(60_000))
    is_paid = rng.random() > gross / 2000
    is_refunded = is_paid and rng.random() < gross / 2500 + delay_hours / 80
    return {
        "order_id": f"P{index}",
        "gross": str(gross),
        "paid": str(gross * is_paid),
        "address": rng.choice(PROVINCES),
        "created_at": created_at,
        "paid_at": created_at + timedelta(hours=delay_hours) if is_paid else None,
        "refund": str(gross * is_refunded),
    }


def _generate_listing_snapshots(rng: random.Random, index: int) -> Rows:
    price = rng.randint(20, 400)
    listing = {
        "listing_id": f"P{index}",
        "title": "补水面膜",
        "shop": f"店{rng.randrange(9)}",
    }
    return [
        {
            **listing,
            "snapshot_date": date(2025, 11, day),
            "price": str(price - 10 * (day == 11)),
            "sale_count": round(400_000 / price * rng.uniform(0.9, 1.1)),
            "comment_count": rng.randrange(50),
        }
        for day in range(7, 15)
    ]
