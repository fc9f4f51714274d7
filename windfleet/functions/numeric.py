"""Exact decimal rounding and number-to-text rules, as JVM column expressions.

Spark's ``round`` and ``bround`` round the shortest decimal text of a double, not its
exact binary value, so a value such as 0.155 (really 0.15499999999999999...) rounds the
wrong way. ``format_number`` with a pattern rounds the exact value, ties to even.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EXACT_INT_LIMIT = float(2**52)


def format_fixed(x: Column, digits: int) -> Column:
    """Text of ``x`` with exactly ``digits`` decimals, correctly rounded, no grouping."""
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return F.call_function("format_number", x, F.lit(pattern))


def round_half_even(x: Column, digits: int) -> Column:
    """``x`` correctly rounded to ``digits`` decimals (0 to 15), exact ties to even.

    Null stays null; NaN, infinities and values too large to carry a fraction pass
    through unchanged.
    """
    return F.when(F.abs(x) < F.lit(_EXACT_INT_LIMIT), format_fixed(x, digits).try_cast("double")).otherwise(x)


def python_float_text(x: Column) -> Column:
    """The shortest round-trip text of a double, laid out as Python's ``repr`` does.

    Whole numbers keep ``.0``; exponent form is used below 1e-4 and from 1e16, with at
    least two exponent digits (``1e-05``, ``2.5e+16``); NaN is ``nan``, infinities
    ``inf``/``-inf``; null stays null. The digits are Spark's own double-to-text
    conversion, which already prints plain decimals between 1e-3 and 1e7 exactly as
    Python does; outside that range its ``d.dddE<n>`` form is re-laid out.
    """
    text = x.cast("double").cast("string")
    pattern = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(text, pattern, 1)
    lead = F.regexp_extract(text, pattern, 2)
    frac = F.regexp_replace(F.regexp_extract(text, pattern, 3), "0+$", "")
    exp = F.regexp_extract(text, pattern, 4).try_cast("int")
    # exp >= 7: plain digits with the point moved right (Python keeps plain form below 1e16).
    shifted = F.when(
        F.length(frac) <= exp,
        F.concat(lead, frac, F.repeat(F.lit("0"), exp - F.length(frac)), F.lit(".0")),
    ).otherwise(F.concat(lead, F.substring(frac, 1, 1_000).substr(F.lit(1), exp), F.lit("."), _tail(frac, exp + 1)))
    # exp == -4: plain 0.000ddd.
    small = F.concat(F.lit("0.000"), lead, frac)
    mant = F.when(frac == "", lead).otherwise(F.concat(lead, F.lit("."), frac))
    expo = F.concat(F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")), F.lpad(F.abs(exp).cast("string"), 2, "0"))
    scientific = F.concat(mant, F.lit("e"), expo)
    relaid = F.concat(
        sign,
        F.when((exp >= 7) & (exp < 16), shifted).when(exp == -4, small).otherwise(scientific),
    )
    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(text == "NaN", F.lit("nan"))
        .when(text == "Infinity", F.lit("inf"))
        .when(text == "-Infinity", F.lit("-inf"))
        .when(text.rlike(pattern), relaid)
        .otherwise(text)
    )


def python_float_texts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with each listed column replaced by ``python_float_text`` of it."""
    return df.withColumns({c: python_float_text(F.col(c)) for c in columns})


def _tail(s: Column, start: Column) -> Column:
    """``s`` from 1-based position ``start`` to its end."""
    return s.substr(start, F.length(s) - start + 1)
