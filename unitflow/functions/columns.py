"""Column expressions for the business rules: pricing, labels, defaults.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from unitflow.sources.tables import MONEY_TYPE

# The per-hop markup every transfer and sale applies.
MARKUP_RATE = Decimal("0.08")

# Default reason of a return when none is given.
DEFAULT_RETURN_REASON = "Factory Deffect"

# A return reason is kept to this many characters.
REASON_LENGTH = 30

# Anonymous sales (customer 0) go to one of the buyers 1 to 9.
ANONYMOUS_BUYERS = (1, 9)

# Returns with location 0 are booked at a node drawn from 8000 to 12000.
DEFAULT_RETURN_LOCATIONS = (8000, 12000)

# Constants placed between the factory code and the time in a serial label.
SERIAL_LABEL_CONSTANTS = ("131", "1217")


def moment(value) -> Column:
    """A timestamp without time zone, as a literal; built from text so that
    no session or process time zone shifts it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def money(c: Column) -> Column:
    """Round to cents, half away from zero (a decimal cast rounds half up)."""
    return c.cast(MONEY_TYPE)


def markup(cost: Column, rate: Decimal = MARKUP_RATE) -> Column:
    """cost x rate + cost, rounded to cents; null stays null."""
    return money(cost * F.lit(rate) + cost)


def production_cost(base_cost: Column, tax: Column) -> Column:
    """base x tax + base rounded to cents; 0.00 when either is missing."""
    return F.coalesce(money(base_cost * tax + base_cost), F.lit(Decimal("0.00")).cast(MONEY_TYPE))


def factory_code(factory_name: Column) -> Column:
    """Upper-cased first two characters of the factory's name."""
    return F.upper(F.substring(factory_name, 1, 2))


def work_order_code(factory_name: Column, work_id: Column) -> Column:
    """What the serials of a work order begin with: factory code, 12-digit work order."""
    return F.concat(factory_code(factory_name), F.lpad(work_id.cast("string"), 12, "0"))


def numbered_serial(code: Column, unit_no: Column) -> Column:
    """The work order's code and a 7-digit unit number; without a number, the code itself."""
    return F.when(unit_no.isNull(), code).otherwise(F.concat(code, F.lpad(unit_no.cast("string"), 7, "0")))


def unit_serial(factory_name: Column, work_id: Column, unit_no: Column) -> Column:
    """Unique unit key: factory code, 12-digit work order, 7-digit unit number."""
    return numbered_serial(work_order_code(factory_name, work_id), unit_no)


def serial_label(factory_name: Column, ts: Column) -> Column:
    """The legacy label: code, constants, yy, MM, then unpadded d, H, m, s."""
    return F.concat(
        factory_code(factory_name),
        F.lit(SERIAL_LABEL_CONSTANTS[0]),
        F.lit(SERIAL_LABEL_CONSTANTS[1]),
        F.date_format(ts, "yyMM"),
        F.dayofmonth(ts).cast("string"),
        F.hour(ts).cast("string"),
        F.minute(ts).cast("string"),
        F.second(ts).cast("string"),
    )


def draw(key: Column, low: int, high: int, salt: str) -> Column:
    """A repeatable whole number from low to high inclusive, a function of key.

    A keyed 64-bit hash replaces an unseeded random draw, so reruns, retries
    and any partitioning give the same value.
    """
    span = high - low + 1
    return (F.lit(low) + F.pmod(F.xxhash64(F.lit(salt), key), F.lit(span))).cast("bigint")


def anonymous_customer(customer_id: Column, seq: Column) -> Column:
    """Customer 0 becomes a buyer from 1 to 9 drawn from seq; others as given."""
    lo, hi = ANONYMOUS_BUYERS
    return F.when(customer_id == 0, draw(seq, lo, hi, "customer")).otherwise(customer_id)


def return_location(warehouse_id: Column, seq: Column) -> Column:
    """Location 0 becomes a node from 8000 to 12000 drawn from seq; null stays null."""
    lo, hi = DEFAULT_RETURN_LOCATIONS
    return F.when(warehouse_id == 0, draw(seq, lo, hi, "location")).otherwise(warehouse_id)


def return_reason(reason: Column) -> Column:
    """The given reason cut to 30 characters, or the default reason."""
    return F.coalesce(F.substring(reason, 1, REASON_LENGTH), F.lit(DEFAULT_RETURN_REASON))


def sold_label(is_sold: Column) -> Column:
    """'NO' for false, 'YES' for true or null."""
    return F.when(is_sold == F.lit(False), F.lit("NO")).otherwise(F.lit("YES"))


def month_start(ts: Column) -> Column:
    return F.trunc(ts, "month")


def seconds_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in seconds as a double, microseconds included."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(1e6)


def trimmed_length(s: Column) -> Column:
    """Length in characters, trailing spaces not counted."""
    return F.length(F.regexp_replace(s, r" +$", ""))
