"""Business constants of the billing job.

Every value here is a default: the operators take them as parameters so a
seller with other centres, regions or account numbers can pass their own.
"""

from __future__ import annotations

from dataclasses import dataclass

# Fulfilment centre whose shipments are never billed by this job.
EXCLUDED_CENTRE = "XHJW"

# Order-report lines are billable when the SKU carries this marker
# (marketplace-fulfilled listings) and the item status is one of these.
FULFILLED_SKU_MARKER = "FBA"
BILLABLE_ITEM_STATUSES = ("Shipping", "Shipped")

# Order amount columns, in the order the net amount uses them:
# item + shipping + gift wrap - item promotion - shipping promotion.
AMOUNT_COLUMNS = (
    "item_price",
    "shipping_price",
    "gift_wrap_price",
    "item_promotion_discount",
    "ship_promotion_discount",
)

# A readable amount: optional sign, digits with at most one decimal point
# (at least one digit), optional exponent, surrounding white space allowed.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


@dataclass(frozen=True)
class RegionRule:
    """One stock region: the centre prefixes routed to it and its billing account."""

    region: str
    prefixes: tuple[str, ...]
    account_name: str
    account_number: str


# Region rules: centre prefixes, home state (the region name), account name
# and ten-digit account number, in the report's region order.
REGION_RULES = (
    RegionRule("MAHARASHTRA", ("PNQ", "BOM"), "AMAZON(MAHARASHTRA)", "1234567890"),
    RegionRule("KARNATAKA", ("BLR",), "AMAZON(KARNATAKA)", "1234567892"),
    RegionRule("GUJARAT", ("AMD",), "AMAZON(GUJARAT)", "1234567894"),
    RegionRule("HARYANA", ("DEL",), "AMAZON(HARYANA)", "1234567893"),
)

# Account used when the centre's region and the buyer's state disagree.
DEFAULT_ACCOUNT_NAME = "AMAZON(OMS)"
DEFAULT_ACCOUNT_NUMBER = "1234567891"

REGION_ORDER = tuple(rule.region for rule in REGION_RULES)

# Columns each input must carry, with the kind of type the job needs.
REQUIRED_COLUMNS = {
    "shipments": {"order_id": "text", "sku": "text", "qty": "integer", "fc": "text"},
    "billed": {"order_id": "text", "sku": "text", "qty": "integer", "fc": "text"},
    "products": {"sku": "text", "moq": "integer", "stock_sku": "text"},
    "b2c": {"order_id": "text", "ship_to_state": "text"},
    "b2b": {"order_id": "text", "bill_to_state": "text"},
    "order_lines": {
        "order_id": "text",
        "sku": "text",
        "item_status": "text",
        "item_price": "text",
        "shipping_price": "text",
        "gift_wrap_price": "text",
        "item_promotion_discount": "text",
        "ship_promotion_discount": "text",
    },
    "stock": {
        "region": "text",
        "stock_sku": "text",
        "scancode": "text",
        "mrp": "number",
        "stock": "integer",
    },
}

INPUT_TABLES = tuple(REQUIRED_COLUMNS)

DEMAND_COLUMNS = (
    "order_id",
    "sku",
    "qty",
    "fc",
    "moq",
    "stock_sku",
    "ship_state",
    "net_amt",
    "code1",
    "code2",
)

LINE_COLUMNS = (
    "region",
    "order_id",
    "sku",
    "qty",
    "fc",
    "moq",
    "stock_sku",
    "ship_state",
    "net_amt",
    "code1",
    "code2",
    "scancode",
    "mrp",
    "alloc_qty",
    "gross_amt",
    "discount",
    "lot_seq",
    "shortage",
)

CANDIDATE_COLUMNS = (
    "region",
    "order_id",
    "sku",
    "qty",
    "stock_sku",
    "lot_seq",
    "scancode",
    "mrp",
    "stock",
    "alloc_qty",
)

# Report headers of the exported sheets, by canonical column.
SOURCE_HEADERS = {
    "order_id": "Amazon Order Id",
    "sku": "Merchant SKU",
    "qty": "Shipped Quantity",
    "fc": "FC",
    "moq": "MOQ",
    "stock_sku": "Modi SKU",
    "ship_state": "Ship To State",
    "net_amt": "NetAmt",
    "code1": "code1",
    "code2": "code2",
    "scancode": "Scancode",
    "mrp": "MRP",
    "alloc_qty": "Allocated Qty",
    "gross_amt": "MRP*Quantity",
    "discount": "Discount",
    "region": "region",
    "lot_seq": "lot_seq",
    "shortage": "shortage",
}
