"""Text cleaning expressions for listing exports and pages.

All helpers build native Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit texts that listing exports append to quantities, removed before digits
# are read ('m2' and 'CO2' hold digits, so they must go first).
UNIT_TEXTS = (" €", "m2 environ", "m2 Loi Carrez", "m2environ", "kWh/m².an", "kgCO2/m².an")

# Every white-space character, no-break and narrow no-break spaces included.
WHITESPACE_RE = r"[\s\h\v\x{00A0}\x{2007}\x{202F}\x{FEFF}]"

# Letters that are not plain accented forms, with their ASCII spelling.
_SPECIAL_ASCII = {
    "œ": "oe", "Œ": "OE", "æ": "ae", "Æ": "AE", "ß": "ss", "°": "deg",
    "ø": "o", "Ø": "O", "đ": "d", "Đ": "D", "ł": "l", "Ł": "L", "ı": "i",
}


def _accent_table() -> tuple[str, str]:
    """Accented Latin letters (Latin-1, Latin Extended-A, -B and Additional) and their base letters."""
    src, dst = [], []
    for code in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(code)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENT_SRC, _ACCENT_DST = _accent_table()


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_ascii(c) -> Column:
    """Replace accented Latin letters by their base letters (é→e, œ→oe, °→deg), whether the
    accent is part of the letter or a character of its own."""
    out = F.regexp_replace(F.translate(col_of(c), _ACCENT_SRC, _ACCENT_DST), r"\p{M}", "")
    for k, v in _SPECIAL_ASCII.items():
        out = F.replace(out, F.lit(k), F.lit(v))
    return out


def strip_units(c, units=UNIT_TEXTS) -> Column:
    """Remove unit texts, then every white-space character."""
    out = reduce(lambda acc, u: F.replace(acc, F.lit(u), F.lit("")), units, col_of(c))
    return F.regexp_replace(out, WHITESPACE_RE, "")


def integer_text(c, dtype: str = "bigint", units=UNIT_TEXTS) -> Column:
    """Quantity text as an integer: units and spaces removed, then an optional '-' and
    digits only, else NULL ('199 000 €*' and '250 000 € HAI' give NULL)."""
    s = strip_units(c, units)
    return F.when(s.rlike(r"^-?[0-9]+$"), s.try_cast(dtype))


def zero_as_null(c: Column) -> Column:
    return F.when(c != 0, c)


def postal_code_text(c) -> Column:
    """Postal code read as a number ('35000.0') and written as 5-digit zero-padded text;
    longer and negative numbers give NULL."""
    num = col_of(c).try_cast("double")
    whole = F.when(num.isNotNull() & ~F.isnan(num) & (num >= 0) & (num < 1e5), num.cast("bigint"))
    return F.lpad(whole.cast("string"), 5, "0")


def is_blank(c) -> Column:
    """NULL, empty or only white space (tabs included)."""
    c = col_of(c)
    return c.isNull() | (F.regexp_replace(c, WHITESPACE_RE, "") == "")


def fill_blank(c, token: str = "NC") -> Column:
    return F.when(is_blank(c), F.lit(token)).otherwise(col_of(c))


_UPDATE_RE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?)?$"


def parse_day_first_time(c) -> Column:
    """'dd/mm/yyyy à HH:MM[:SS]' or 'dd/mm/yyyy' as a wall-clock timestamp_ntz.

    Built from the parts with try_make_timestamp_ntz, so impossible dates (31/02)
    give NULL and no session time zone is involved."""
    s = F.replace(col_of(c), F.lit(" à "), F.lit(" "))
    ok = s.rlike(_UPDATE_RE)

    def part(i: int, default: int | None = None) -> Column:
        p = F.regexp_extract(s, _UPDATE_RE, i)
        v = F.when(p != "", p.try_cast("int"))
        return F.coalesce(v, F.lit(default)) if default is not None else v

    ts = F.try_make_timestamp_ntz(
        part(3), part(2), part(1), part(4, 0), part(5, 0), part(6, 0).cast("decimal(16,6)")
    )
    return F.when(ok, ts)


def squeeze_text(c) -> Column:
    """Newlines removed and each run of two spaces made one."""
    out = F.regexp_replace(col_of(c), r"[\r\n]", "")
    return F.replace(out, F.lit("  "), F.lit(" "))
