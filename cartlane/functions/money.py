"""Exact money arithmetic.

Prices arrive as JSON doubles. Summing doubles makes the last bits depend on row order and
lets one NaN poison a total, so prices are taken by their shortest decimal spelling, summed
exactly, rounded half up and only then turned back into doubles.

No single decimal type holds both very large and very fine prices. An amount is therefore a
pair of decimals, the whole units and the rest, which are summed side by side and meet again
when the total is rounded. Whole units go up to 38 digits and the rest down to 18.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this, a price's whole units and its rest come from one decimal; a double from here on is whole.
_SMALL = 1e18
_SPELLED = "decimal(37,18)"


def line_amount(price: Column, quantity: Column | int = 1) -> Column:
    """price x quantity as an exact amount; NULL when either is NULL or price is no finite number."""
    quantity = F.lit(quantity) if isinstance(quantity, int) else quantity
    usable = quantity.isNotNull() & (F.abs(price) < F.lit(float("inf")))  # NaN is above infinity
    small = F.abs(price) < F.lit(_SMALL)
    spelled = F.when(small, price).try_cast(_SPELLED)
    units = F.when(small, F.floor(spelled).cast("decimal(38,0)")).otherwise(price.try_cast("decimal(38,0)"))
    rest = F.when(small, spelled - F.floor(spelled)).otherwise(F.lit(0)).cast("decimal(19,18)")
    count = quantity.cast("decimal(10,0)")
    return F.when(usable, F.struct(F.try_multiply(units, count).alias("units"), (rest * count).alias("rest")))


def total(amount: Column) -> Column:
    """Aggregate: the exact sum of amounts, or of totals; NULL if there are none."""
    units, rest = F.try_sum(amount["units"]), F.try_sum(amount["rest"])
    return F.when(units.isNotNull(), F.struct(units.alias("units"), rest.cast("decimal(38,18)").alias("rest")))


def difference(left: Column, right: Column) -> Column:
    """left - right of two amounts."""
    return F.struct((left["units"] - right["units"]).cast("decimal(38,0)").alias("units"),
                    (left["rest"] - right["rest"]).cast("decimal(38,18)").alias("rest"))


def money(amount: Column, digits: int = 2) -> Column:
    """An exact total rounded half up to `digits` decimals, as a double."""
    units, rest = amount["units"], amount["rest"]
    # A double has no decimals left from 1e17 on.
    both = F.when(F.abs(units) < F.lit(10 ** 17), units).cast("decimal(18,0)") + F.when(
        F.abs(rest) < F.lit(10 ** 17), rest).cast("decimal(36,18)")
    return F.coalesce(F.round(both, digits).cast("double"), units.cast("double") + rest.cast("double"))


def round_as_stored(value: Column) -> Column:
    """A double of 0 or more rounded to 2 decimals by its exact binary value, ties to even.

    0.025 is stored as slightly more than that and becomes 0.03; 3.125 is a tie and becomes 3.12.
    """
    whole = F.floor(value)
    # Times a power of two, a double keeps all its bits, so the fraction is exact as an integer.
    one = F.lit(2 ** 62).cast("decimal(19,0)")
    hundredths = ((value - whole) * F.lit(float(2 ** 62))).cast("bigint").cast("decimal(19,0)") * F.lit(100)
    down = F.floor(hundredths / one).cast("int")
    # The division may round, so the remainder is taken from the integers.
    twice = (hundredths - down * one) * F.lit(2)
    up = (twice > one) | ((twice == one) & (down % 2 == 1))
    return ((whole * 100 + down + up.cast("int")) / F.lit(100.0)).cast("double")
