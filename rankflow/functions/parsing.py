"""Lenient parsing of the dirty text columns of the logs.

Bad input becomes NULL rather than an error, whatever the session's ANSI
setting: every cast here is a ``try_`` form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a slot index: optional sign, ASCII digits, optional
# fraction. Group 1 is the integer part.
SLOT_PATTERN = r"^([+-]?[0-9]+)([.][0-9]*)?$"

# The one accepted pay-time format, as a Spark datetime pattern and as the
# exact shape of its text.
PAY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
PAY_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

CID_PATH = "$.cur_pg.cid"

# Contexts in which one match both proves the JSON valid and finds the content
# id: members that are all ASCII texts without escapes, and the page among them.
# Group 1 is the id. Any other context is left to the JSON readers.
_TEXT = r'"[ !#-\[\]-~]*+" *+'
_MEMBER = f"{_TEXT}: *+{_TEXT}"
_TO_PAGE, _TO_ID = (rf'\{{ *+(?:(?!"{key}"){_MEMBER}, *+)*+"{key}" *+: *+' for key in ("cur_pg", "cid"))
_TO_END = rf"(?:, *+{_MEMBER})*+\}} *+"
PLAIN_CONTEXT = rf'^ *+{_TO_PAGE}{_TO_ID}"([ !#-\[\]-~]++)" *+{_TO_END}{_TO_END}\z'

# Spark's JSON readers accept more than JSON unless told otherwise.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json(text: Column | str) -> Column:
    """True when the whole text is one JSON value; False for NULL.

    The readers stop after the first value, so the text is read as the first
    of two elements of a list. Anything after its value is then an error, or
    moves the second element from its place.
    """
    elements = F.from_json(F.concat(F.lit("["), _col(text), F.lit(',"end of text"]')), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(elements) == 2) & (F.get(elements, 1) == "end of text"), F.lit(False))


def content_id(udf_kv: Column | str = "udf_kv") -> Column:
    """Content id of the page, ``$.cur_pg.cid`` of the JSON context, as text.

    NULL when the context is NULL, is not JSON (truncated text, single quotes
    and trailing text included), or the path is absent or JSON null. Numbers and objects come back as
    their JSON text.

    Reading JSON is most of the cost of a scan of the log, so plain contexts are
    matched by a pattern instead, which gives the same id.
    """
    text = _col(udf_kv)
    plain = F.get(F.regexp_extract_all(text, F.lit(PLAIN_CONTEXT), F.lit(1)), F.lit(0))
    return F.coalesce(plain, F.when(is_json(text), F.get_json_object(text, CID_PATH)))


def one_based_position(item_idx: Column | str = "item_idx") -> Column:
    """1-based display position from the text slot index, as a long.

    The integer part of the trimmed text plus one, if the text is a signed
    decimal number of ASCII digits whose integer part fits a 32-bit int;
    else NULL. ``'3.7'`` gives 4, ``'-1'`` gives 0, ``'n/a'`` gives NULL.
    """
    integer_part = F.regexp_extract(F.trim(_col(item_idx)), SLOT_PATTERN, 1)
    return (integer_part.try_cast("int").cast("long") + F.lit(1)).alias("pos")


def valid_pay_time(text: Column | str = "order_pay_time") -> Column:
    """True when the whole text is a real time in exactly PAY_TIME_FORMAT.

    NULL input gives False, so the result can be used directly in filters
    and in ``when`` branches.
    """
    t = _col(text)
    ok = t.rlike(PAY_TIME_SHAPE) & F.try_to_timestamp(t, F.lit(PAY_TIME_FORMAT)).isNotNull()
    return F.coalesce(ok, F.lit(False))


def pay_time_text(text: Column | str = "order_pay_time") -> Column:
    """The pay time re-printed in PAY_TIME_FORMAT if it parses strictly, else NULL.

    A strictly parsed value prints back as itself, so the text is returned as
    written and no time zone takes part.
    """
    t = _col(text)
    return F.when(valid_pay_time(t), t)


def pay_day(text: Column | str = "order_pay_time") -> Column:
    """``yyyyMMdd`` day key of a strictly valid pay time, else NULL.

    The date is the one written in the text; no time zone shift applies.
    """
    t = _col(text)
    digits = F.concat(F.substring(t, 1, 4), F.substring(t, 6, 2), F.substring(t, 9, 2))
    return F.when(valid_pay_time(t), digits.cast("long"))
