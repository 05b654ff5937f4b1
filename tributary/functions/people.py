"""Column expressions for person records: strict ages, name splitting, text.

A raw person is ``(name string, age int)``; a person is
``(first_name string, last_name string, age int)``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The raw person schema every person source is bound to, name then age.
RAW_PERSON_DDL = "name string, age int"

# Error codes, in the order they are checked.
MISSING_NAME = "missing_name"
MISSING_AGE = "missing_age"
BAD_AGE = "bad_age"
BAD_NAME = "bad_name"

# An optional sign and ASCII digits only: no spaces, no decimal point, no
# other scripts' digits.  \A and \z, because $ would let a final newline in.
_STRICT_INT = r"\A[+-]?[0-9]+\z"


def strict_int(text: Column) -> Column:
    """Parse text as a 32-bit integer the strict way, else null.

    Accepts ``+7``, ``-3`` and ``007``; rejects ``' 60'``, ``'60 '``,
    ``'60.0'``, ``''``, non-ASCII digits and values outside 32 bits.
    """
    return F.when(text.rlike(_STRICT_INT), text.try_cast("int"))


def split_name(name: Column) -> Column:
    """struct(first_name, last_name) of a full name, or null if it can't split.

    Trailing U+0020 spaces are stripped, then the name is cut at each single
    U+0020 (tabs, no-break spaces and newlines are not separators).  The first
    name is the first piece and the last name the second; further pieces are
    dropped.  Fewer than two pieces means the name cannot be split.
    """
    pieces = F.split(F.rtrim(name), " ", 3)
    return F.when(
        F.size(pieces) >= 2,
        F.struct(pieces[0].alias("first_name"), pieces[1].alias("last_name")),
    )


def record_line(first_name: Column, last_name: Column, age: Column) -> Column:
    """The printed form of a person: ``GoodRecord(first,last,age)``.

    Names are copied unchanged (no quoting or escaping); the age is decimal.
    """
    return F.concat(
        F.lit("GoodRecord("),
        first_name,
        F.lit(","),
        last_name,
        F.lit(","),
        age.cast("string"),
        F.lit(")"),
    )
