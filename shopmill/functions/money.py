"""Price parsing, unit correction and conversion to cents for exact aggregation."""

from string import whitespace

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopmill.functions.actions import is_purchase
from shopmill.functions.text import to_number

# The shop's price format: a dollar sign, up to four digits, any one character, up to two digits.
PRICE_PATTERN = r"\$([0-9]{0,4}.[0-9]{0,2})"

# A sale-to-list price ratio below this threshold means the list price was entered in cents.
MIN_PRICE_RATIO = 0.1


def parse_price(text: Column) -> Column:
    """Extract the dollar amount from text such as `now US$1,234.56 each`; return null if absent.

    The pattern allows four digits before the decimal point, so `$12,345.67` parses as 12345.
    Scientific notation is not supported, so `$1e5` returns null.
    """
    unix_lines_flag = "(?d)"
    without_commas = F.replace(text, F.lit(","))
    amount = F.regexp_extract(without_commas, unix_lines_flag + PRICE_PATTERN, 1)
    return to_number(F.btrim(amount, F.lit(whitespace)), allow_exponent=False)


def is_in_cents(list_price: Column, sale_price: Column) -> Column:
    """Return whether the sale-to-list price ratio implies that the list price is in cents."""
    return F.coalesce(
        F.try_divide(sale_price, list_price) < MIN_PRICE_RATIO, F.lit(False)
    )


def corrected_list_price(list_price: Column, sale_price: Column) -> Column:
    """Return the list price in dollars, converting values that were entered in cents."""
    return F.when(is_in_cents(list_price, sale_price), list_price / 100).otherwise(
        list_price
    )


def cents(dollars: Column) -> Column:
    """Convert dollars to integer cents, rounding half up; return null on 64-bit overflow."""
    return (dollars.try_cast("decimal(19,2)") * 100).try_cast("bigint")


def purchase_revenue_cents() -> Column:
    """Return revenue in cents: sale price times quantity for a priced purchase, otherwise 0."""
    revenue = F.when(is_purchase(), cents(F.col("special_price")) * F.col("quantity"))
    return F.coalesce(revenue, F.lit(0))
