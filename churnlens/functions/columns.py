"""Scalar and aggregate column expressions.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation and never calls back into Python.

Numeric conventions used by every report:

* ``rnd(x, d)`` rounds half to even at ``d`` decimals as ``rint(x * 10^d) / 10^d``.
  Spark's ``round`` rounds half up and ``bround`` works on the decimal
  representation, so neither gives the same answer on values such as 1.015.
* Sums and means of fractional columns are computed over the values scaled to
  six decimals and summed as ``decimal(38,0)``. Integer sums are associative,
  so the result does not depend on partitioning or task order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.strip() white space: tab, line feed, vertical tab, form feed,
# carriage return, the four information separators, space, next line,
# no-break space, ogham space mark, en quad .. hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# The same characters, listed for btrim, which strips a character set without a regex.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A date, optionally followed by a time of day, as the raw tables export it.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?$"
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$"

_SCALE = 1_000_000.0
# Whole doubles below this are exact as a bigint, which turns into a decimal much faster than a double does.
_EXACT_WHOLE = float(2**53)
# A power of two, so that dividing a double by it is exact.
_PART = 2**32


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c: Column | str, digits: int) -> Column:
    """Round half to even at ``digits`` decimals; ``-0.0`` is normalised to ``0.0``."""
    factor = float(10**digits)
    return F.rint(_col(c) * F.lit(factor)) / F.lit(factor) + F.lit(0.0)


def scaled(c: Column | str) -> Column:
    """The value in millionths as an exact decimal, ready to be summed."""
    value = F.rint(_col(c).cast("double") * F.lit(_SCALE))
    return F.when(F.abs(value) < F.lit(_EXACT_WHOLE), value.cast("bigint").cast("decimal(38,0)")).otherwise(
        value.cast("decimal(38,0)")
    )


def scaled_parts(c: Column | str) -> tuple[Column, Column]:
    """The value of :func:`scaled` as high and low bigint parts, whose sums cost a fraction of a decimal's.

    Meant for counts and other measures whose total stays below 10^22.
    """
    value = F.rint(_col(c).cast("double") * F.lit(_SCALE))
    high = F.floor(value / F.lit(float(_PART)))
    return high, (value - high.cast("double") * F.lit(float(_PART))).cast("bigint")


def exact_sum_of_parts(high_sum: Column | str, low_sum: Column | str) -> Column:
    """Turn the sums of both :func:`scaled_parts` back into a double."""
    return exact_sum_of_scaled(_col(high_sum).cast("decimal(20,0)") * F.lit(_PART) + _col(low_sum))


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of a fractional column (null when all are null)."""
    return F.sum(scaled(c)).cast("double") / F.lit(_SCALE)


def exact_sum_of_scaled(scaled_sum: Column | str) -> Column:
    """Turn an already summed ``scaled`` decimal back into a double."""
    return _col(scaled_sum).cast("double") / F.lit(_SCALE)


def exact_mean(c: Column | str) -> Column:
    """Order-independent mean of the non-null values (null when there are none)."""
    return F.try_divide(exact_sum(c), F.count(_col(c)).cast("double"))


def int_mean(c: Column | str) -> Column:
    """Mean of a whole-number column: exact integer sum over the non-null count."""
    return F.try_divide(F.sum(_col(c)).cast("double"), F.count(_col(c)).cast("double"))


def safe_div(a: Column | str, b: Column | str) -> Column:
    """``a / b`` as double, null when ``b`` is zero or either side is null."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def rate_block(churned: Column | str, total: Column | str) -> list[Column]:
    """Retained, ChurnRate_pct and RetentionRate_pct from churned and total counts.

    Retention is derived from the already rounded churn rate, so the two
    percentages always add up to exactly 100.
    """
    churned, total = _col(churned), _col(total)
    churn_rate = rnd(safe_div(churned, total) * F.lit(100.0), 2)
    return [
        (total - churned).alias("Retained"),
        churn_rate.alias("ChurnRate_pct"),
        rnd(F.lit(100.0) - churn_rate, 2).alias("RetentionRate_pct"),
    ]


def trim_text(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; empty text becomes null.

    Most text begins and ends with a visible ASCII character and is returned as it is,
    since looking up its ends among all white space takes several times as long.
    """
    text = _col(c)
    ends_visibly = [(end >= F.lit("!")) & (end < F.lit("\x7f")) for end in (text, F.substring(text, -1, 1))]
    return F.when(ends_visibly[0] & ends_visibly[1], text).otherwise(
        F.nullif(F.btrim(text, F.lit(WHITESPACE_CHARS)), F.lit(""))
    )


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    ``DevTools`` becomes ``Devtools`` and ``e-commerce b2b`` ``E-Commerce B2B``,
    unlike ``initcap``, which starts a word only after a space.
    """
    pieces = F.split(_col(c), r"(?<=\P{L})(?=\p{L})")
    capitalised = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.array_join(capitalised, "")


def parse_date(c: Column | str) -> Column:
    """Parse trimmed ``yyyy-MM-dd`` text (optionally with a time of day) to a date.

    Other layouts, impossible days and junk give null rather than an error.
    """
    text = trim_text(c)
    return F.when(text.rlike(DATE_TEXT_PATTERN), F.substring(text, 1, 10).try_cast("date"))


def parse_timestamp_ntz(c: Column | str) -> Column:
    """Parse trimmed ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss`` text to a zone-less timestamp.

    The cast rejects impossible days and times, so they become null.
    """
    text = trim_text(c)
    return F.when(text.rlike(TIMESTAMP_TEXT_PATTERN), text.try_cast("timestamp_ntz"))
