"""Number formatting that matches Python's ``repr`` of floats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCI = r"^(-?)(\d)\.(\d+)E(-?\d+)$"


def float_text(x: Column) -> Column:
    """Shortest round-trip decimal with at least one decimal place.

    Spark writes doubles from 10^7 up (and below 10^-3) in exponent form;
    Python only from 10^16 (and below 10^-4). This rewrites Spark's exponent
    form into Python's. Null and NaN print as ``nan``.
    """
    s = x.cast("double").cast("string")
    sign = F.regexp_extract(s, _SCI, 1)
    lead = F.regexp_extract(s, _SCI, 2)
    frac = F.regexp_extract(s, _SCI, 3)
    frac = F.when(frac == "0", F.lit("")).otherwise(frac)
    exp = F.regexp_extract(s, _SCI, 4).cast("int")
    digits = F.concat(lead, frac)
    big_int = F.concat(sign, digits, F.repeat(F.lit("0"), exp - F.length(frac)), F.lit(".0"))
    big_frac = F.concat(
        sign,
        F.substring(digits, 1, exp + 1),
        F.lit("."),
        F.substring(digits, exp + 2, 400),
    )
    big = F.when(F.length(frac) <= exp, big_int).otherwise(big_frac)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    mantissa = F.concat(lead, F.when(frac == "", F.lit("")).otherwise(F.concat(F.lit("."), frac)))
    huge = F.concat(sign, mantissa, F.lit("e+"), F.lpad(exp.cast("string"), 2, "0"))
    tiny = F.concat(sign, mantissa, F.lit("e-"), F.lpad((-exp).cast("string"), 2, "0"))
    is_sci = s.rlike(_SCI)
    return (
        F.when(x.isNull() | F.isnan(x.cast("double")), F.lit("nan"))
        .when(~is_sci, s)
        .when(exp >= 16, huge)
        .when(exp >= 0, big)
        .when(exp >= -4, small)
        .otherwise(tiny)
    )


def int_text(x: Column) -> Column:
    """Integer text; null prints as ``nan`` (an empty statistic)."""
    return F.coalesce(x.cast("bigint").cast("string"), F.lit("nan"))
