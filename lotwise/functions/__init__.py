"""Column expressions used by the billing operators; all run inside the JVM."""

from lotwise.functions.accounts import account_name, account_number, route_region
from lotwise.functions.amounts import is_number_text, parse_amount

__all__ = [
    "account_name",
    "account_number",
    "is_number_text",
    "parse_amount",
    "route_region",
]
