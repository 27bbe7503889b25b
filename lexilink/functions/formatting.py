"""Java-style printing of doubles for the stored text layouts.

The stored layouts print a double as the shortest decimal that reads back to
the same value, with at least one digit after the point, in plain notation for
``0.001 <= |x| < 10^7`` and as ``mantissa E exponent`` otherwise (``1.0E-4``,
``2.5E7``).

Spark's string cast already prints this layout, but on older JVMs its digits
are sometimes one longer than needed (``9.999999999999999E22`` for ``1.0E23``).
So a candidate with one significant digit fewer is printed with
``format_string`` and kept when it reads back to the same double; the whole
expression stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _significant_digits(cast_text: Column) -> Column:
    mantissa = F.regexp_replace(F.regexp_extract(cast_text, r"^-?([0-9.]+)", 1), r"\.", "")
    stripped = F.regexp_replace(F.regexp_replace(mantissa, r"^0+", ""), r"0+$", "")
    return F.length(stripped)


def _java_layout(sci: Column, value: Column) -> Column:
    """Java layout of a value given its exact ``d.ddde±x`` text."""
    mantissa = F.regexp_extract(sci, r"^(-?[0-9.]+)e", 1)
    exponent = F.regexp_extract(sci, r"e([+-][0-9]+)$", 1).cast("int")
    trimmed = F.regexp_replace(F.regexp_replace(mantissa, r"0+$", ""), r"\.$", ".0")
    scientific = F.concat(
        F.when(F.instr(trimmed, ".") == 0, F.concat(trimmed, F.lit(".0"))).otherwise(trimmed),
        F.lit("E"),
        exponent.cast("string"),
    )
    plain_digits = F.regexp_replace(sci.cast("decimal(38,20)").cast("string"), r"0+$", "")
    plain = F.regexp_replace(plain_digits, r"\.$", ".0")
    magnitude = F.abs(value)
    return F.when((magnitude >= 1e-3) & (magnitude < 1e7), plain).otherwise(scientific)


def java_double(col: Column | str) -> Column:
    """Column of doubles printed as the shortest round-trip decimal in the Java layout."""
    value = (F.col(col) if isinstance(col, str) else col).cast("double")
    cast_text = value.cast("string")
    digits = _significant_digits(cast_text)
    fmt = F.concat(F.lit("%."), (F.greatest(digits - 2, F.lit(0))).cast("string"), F.lit("e"))
    shorter = F.call_function("format_string", fmt, value)
    exact = shorter.try_cast("double") == value
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))) & (value != 0.0)
    use_shorter = finite & (digits > 1) & exact
    return F.when(value.isNull(), F.lit(None).cast("string")).when(
        use_shorter, _java_layout(shorter, value)
    ).otherwise(cast_text)
