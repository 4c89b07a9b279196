"""Cleaning and derivation expressions.

The raw exports are all text.  These helpers turn a text column into a typed value with the
rules every layer shares:

* ids and counts keep only their digits (``'#12'`` -> 12, ``'21.0'`` -> 210, ``'-5'`` -> 5);
  a value whose digits exceed a 32-bit int raises, because ANSI casts are left on;
* decimals keep digits, ``.`` and ``-`` and cast to ``decimal(18,6)``; ``'-'`` or ``'1.2.3'`` raise;
* dates are trimmed and read as ``yyyy-M-d``, else ``d/M/yyyy``; anything else non-blank raises;
* booleans accept ``true t 1 yes y`` / ``false f 0 no n`` in any case, else NULL;
* names are trimmed of U+0020 only (a trailing non-breaking space stays), blank means absent.

Note that deleting every non-digit makes a float-formatted count tenfold (``'4200.0'`` -> 42000).
That is the documented rule of the layers and is kept on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type of every cleaned decimal measure (KAST, ADR, rating).
DECIMAL_TYPE = "decimal(18,6)"

# Accepted boolean spellings, after trimming and lower-casing.
TRUE_WORDS = ["true", "t", "1", "yes", "y"]
FALSE_WORDS = ["false", "f", "0", "no", "n"]

# Date patterns tried in order: ISO with optional zero padding, then day/month/year.
DATE_PATTERNS = ["yyyy-M-d", "d/M/yyyy"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Trim U+0020 from both ends; other whitespace such as U+00A0 or tabs is kept."""
    return F.trim(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, or NULL when NULL or blank."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or only spaces."""
    return F.coalesce(F.trim(_col(c)) == F.lit(""), F.lit(True))


def non_blank(c: Column | str) -> Column:
    """True when the value has a character other than a space."""
    return ~is_blank(c)


def clean_int(c: Column | str) -> Column:
    """Keep only the digits of a value and cast to int; empty gives NULL, overflow raises.

    Most values are plain numbers, which a cast reads far faster than the pattern.
    """
    value = _col(c)
    number = value.try_cast("int")
    digits = F.nullif(F.regexp_replace(value, r"[^0-9]", ""), F.lit(""))
    return F.when((number >= 0) & (number.cast("string") == value), number).otherwise(digits.cast("int"))


def clean_decimal(c: Column | str) -> Column:
    """Keep digits, ``.`` and ``-`` and cast to decimal(18,6); empty gives NULL, junk raises."""
    return F.nullif(F.regexp_replace(_col(c), r"[^0-9.\-]", ""), F.lit("")).cast(DECIMAL_TYPE)


def parse_bool(c: Column | str) -> Column:
    """Three-valued boolean from free text."""
    v = F.lower(F.trim(_col(c)))
    return F.when(v.isin(TRUE_WORDS), F.lit(True)).when(v.isin(FALSE_WORDS), F.lit(False))


def parse_date(c: Column | str, strict: bool = True) -> Column:
    """Date from ``yyyy-M-d`` or ``d/M/yyyy`` text.

    Blank gives NULL.  With ``strict`` a non-blank value matching neither pattern raises, which
    stops a layer build; without it such a value is NULL (used by the value-violation report).
    """
    v = F.nullif(F.trim(_col(c)), F.lit(""))
    parsed = F.coalesce(*[F.try_to_date(v, p) for p in DATE_PATTERNS])
    if not strict:
        return parsed
    return F.when(v.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("unreadable date: "), v)).cast("date")
    )


def label_to_slot(label: Column | str, side1: Column | str, side2: Column | str) -> Column:
    """1 if ``label`` equals side 1, else 2 if it equals side 2, else NULL (as smallint)."""
    lab = _col(label)
    return (
        F.when(lab == _col(side1), F.lit(1))
        .when(lab == _col(side2), F.lit(2))
        .cast("smallint")
    )


def date_key(d: Column | str) -> Column:
    """Integer ``yyyymmdd`` of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_parts(d: Column | str) -> list[Column]:
    """Calendar day, month, year, ISO weekday (Monday 1), ISO week and weekend flag."""
    d = _col(d)
    iso_dow = (F.weekday(d) + 1).cast("smallint")
    return [
        F.dayofmonth(d).cast("smallint").alias("day"),
        F.month(d).cast("smallint").alias("month"),
        F.year(d).cast("smallint").alias("year"),
        iso_dow.alias("iso_dow"),
        F.weekofyear(d).cast("smallint").alias("iso_week"),
        iso_dow.isin(6, 7).alias("is_weekend"),
    ]


def year_month_label(year: Column | str, month: Column | str) -> Column:
    """``YYYY-MM`` from a calendar year and month; NULL propagates."""
    return F.concat(
        F.lpad(_col(year).cast("string"), 4, "0"), F.lit("-"), F.lpad(_col(month).cast("string"), 2, "0")
    )


def rate3(num: Column | str, den: Column | str) -> Column:
    """``num / den`` rounded half up to 3 decimals, as a double; NULL when ``den`` is 0.

    Works on non-negative integer counts with exact integer arithmetic, so 201 / 400 is 0.503.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    q = F.call_function("div", n * 2000 + d, F.nullif(d * 2, F.lit(0)))
    return F.when(d != 0, (q / F.lit(1000.0)).cast("double"))


def mean3_of_decimal_sum(total: Column | str, count: Column | str) -> Column:
    """Mean of decimal(18,6) values from their exact sum, rounded half up to 3 places.

    Ties go away from zero, so -0.0005 gives -0.001.  The sum is exact (decimal), so the mean is computed
    in integer micro units: ``floor((2 * S + n * 1000) / (2 * n * 1000))`` thousandths, with S the size
    of the sum times 10^6; the sign is put back at the end.
    """
    s = (_col(total) * F.lit(1000000)).cast("decimal(38,0)")
    n = _col(count).cast("decimal(38,0)")
    q = F.call_function("div", F.abs(s) * 2 + n * 1000, F.nullif(n * 2000, F.lit(0)))
    return F.when(n != 0, F.when(s < 0, -q).otherwise(q).cast("double") / F.lit(1000.0))


def safe_kd_ratio(kills: Column | str, deaths: Column | str) -> Column:
    """Exact ``kills / deaths`` rounded half up to 16 places as decimal(28,16).

    NULL when either side is NULL or deaths is 0.  The dividend is widened to scale 5 so that
    Spark's decimal division lands exactly on scale 16 (5 + 10 + 1) with HALF_UP rounding.
    """
    k = _col(kills)
    d = _col(deaths)
    q = k.cast("decimal(15,5)") / d.cast("decimal(10,0)")
    return F.when(d != 0, q.cast("decimal(28,16)"))
