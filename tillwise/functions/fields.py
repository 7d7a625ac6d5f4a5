"""Strict record splitting and lenient field parsing for CSV exports.

Spark's CSV reader silently repairs malformed quoting, and its casts accept `NaN`, `1e3` or a bare
year. Exports need stricter validation: malformed records are rejected, and fields that do not
match a supported format are parsed as null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.schemas import LONG, PRICE, TIMESTAMP

# A field is either fully quoted, with inner quotes doubled, or contains no commas or quotes.
# Possessive quantifiers avoid backtracking and stack overflows on long input.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r'[^,"]*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT}"|{_PLAIN_TEXT})'
_FIELD_TEXT_PATTERN = f'"?+((?<="){_QUOTED_TEXT}|{_PLAIN_TEXT})"?+,'

# Supported number and timestamp formats. Rounding to four decimal places needs at most five.
_INTEGER_PATTERN = r"\A *+(-?[0-9]++)(?:\.[0-9]++)? *+\z"
_PRICE_PATTERN = r"\A *+(-?[0-9]++(?:\.[0-9]{1,5})?)[0-9]*+ *+\z"
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-5][0-9]:[0-5][0-9]\z"
)
_US_TIMESTAMP_PATTERN = (
    rf"\A([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR_PATTERN}) ([0-9]{{1,2}}:[0-5][0-9])\z"
)


def split_record(line: Column) -> Column:
    """Split a CSV line into fields without their outer quotes; null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_TEXT_PATTERN), 1
    )
    has_valid_quoting = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in a field from `split_record`. Empty fields become null."""
    return F.when(field != "", F.replace(field, F.lit('""'), F.lit('"')))


def parse_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer, truncating decimals because spreadsheets write IDs like 17850.0."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast(LONG)


def parse_price(text: Column) -> Column:
    """Parse a price, rounding half up to four decimal places."""
    return F.regexp_extract(text, _PRICE_PATTERN, 1).try_cast(PRICE)


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in ISO (`2023-09-04 13:16:00`) or US (`9/4/2023 13:16`) format."""
    text = F.trim(text)
    normalized = F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text).when(
        text.rlike(_US_TIMESTAMP_PATTERN),
        F.regexp_replace(text, _US_TIMESTAMP_PATTERN, "$3-$1-$2 $4:00"),
    )
    return normalized.try_cast(TIMESTAMP)
