"""Placeholder labels for missing values, shared by all reports."""

UNKNOWN = "未知"
UNKNOWN_CUSTOMER = "未知客户"
UNKNOWN_PRODUCT = "未知商品"
UNKNOWN_SHOP = "未知品牌"
UNKNOWN_REGION = "未知区域"
UNKNOWN_PROVINCE = "未知省份"
UNKNOWN_CITY = "未知地市"
UNKNOWN_SUBCATEGORY = "未知小类"
UNKNOWN_CATEGORY = "未知大类"
UNBRANDED = "Unknown"
