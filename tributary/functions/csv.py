"""Column expressions that cut raw CSV bytes into records and fields.

The dialect is the one the landing folders use:

* bytes are decoded as UTF-8, each maximal ill-formed byte sequence becoming
  U+FFFD, and one leading byte-order mark is dropped;
* a record ends at LF, at CR LF or at the end of the text; a final line end
  adds no record and a completely empty line is no record;
* fields are separated by commas; a field that starts with a double quote
  runs to the next quote that is not doubled, ``""`` inside it is one quote,
  and commas and line ends inside it are kept; text after the closing quote
  is appended; elsewhere quotes and lone CRs are literal; nothing is trimmed.

Everything here is a JVM expression (no Python), so the parse stays inside
the scan's stage and needs no shuffle.  The patterns use possessive
quantifiers only: Java then matches them with loops instead of recursion, so
a field of any length (hundreds of thousands of characters) cannot overflow
the stack, and nothing ever backtracks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, without capturing groups: an optional quoted part followed by
# unquoted text up to a comma or a record end (a CR is literal unless an LF
# follows it).
_FIELD = r'(?:"(?:[^"]++|"")*+"?)?+(?:[^,\r\n]++|\r(?!\n))*+'

# One record: fields separated by commas, then its line end or the end of
# the text.  Group 1 is the record's text without the line end.
RECORD_PATTERN = "(" + _FIELD + "(?:," + _FIELD + r")*+)(?:\r?\n|\z)"

# One field preceded by its comma (the caller prefixes a comma to the record
# so that every match is at least one character long).  Group 1 is the inside
# of the quoted part, group 2 the unquoted text after it.
FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"?)?+((?:[^,\r\n]++|\r(?!\n))*+)'


def decode_utf8(content: Column) -> Column:
    """Binary content as text: invalid UTF-8 becomes U+FFFD, one BOM dropped."""
    return F.regexp_replace(
        F.make_valid_utf8(content.cast("string")), "\\A\\uFEFF", ""
    )


def is_utf8(content: Column) -> Column:
    """True when the bytes are well-formed UTF-8 (empty content counts)."""
    return F.is_valid_utf8(content.cast("string"))


def split_records(text: Column) -> Column:
    """array<string> of the text's record bodies, empty lines left out."""
    return F.filter(
        F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1), lambda r: r != ""
    )


# The first record: completely empty lines skipped, then one record.
FIRST_RECORD_PATTERN = r"\A(?:\r?\n)*+(" + _FIELD + "(?:," + _FIELD + r")*+)"


def first_record(text: Column) -> Column:
    """The text's first record body (its header), '' when it has none.

    Only the start of the text is scanned, so reading headers costs far
    less than cutting every record.
    """
    return F.regexp_extract(text, FIRST_RECORD_PATTERN, 1)


def split_fields(record: Column) -> Column:
    """array<string> of a record body's unquoted field values."""
    prefixed = F.concat(F.lit(","), record)
    quoted = F.regexp_extract_all(prefixed, F.lit(FIELD_PATTERN), 1)
    rest = F.regexp_extract_all(prefixed, F.lit(FIELD_PATTERN), 2)
    return F.zip_with(
        quoted, rest, lambda q, r: F.concat(F.replace(q, F.lit('""'), F.lit('"')), r)
    )


def join_fields(fields: Column) -> Column:
    """A record's fields joined with ',' and not re-quoted (a header's text)."""
    return F.array_join(fields, ",")
