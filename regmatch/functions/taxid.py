"""Spanish tax identifier checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Check letters of personal tax ids, indexed by the number modulo 23.
CHECK_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"
# Leading letters of company tax ids.
COMPANY_LETTERS = "ABCDEFGHJNPQRSUVW"
# Foreign-resident prefixes and the digit each stands for.
FOREIGN_PREFIXES = "XYZ"

NATIONAL = r"^[0-9]{8}[A-Z]\z"
FOREIGN = r"^[XYZ][0-9]{7}[A-Z]\z"
COMPANY = rf"^[{COMPANY_LETTERS}][0-9]{{7}}[0-9A-Z]\z"


def _check_letter(number: Column) -> Column:
    return F.substring(F.lit(CHECK_LETTERS), (number % 23).cast("int") + 1, 1)


def tax_id_is_valid(c: Column) -> Column:
    """Whether a normalised (trimmed, upper-case) tax id is well formed.

    Personal ids need the right check letter; company ids are only checked
    for shape.  NULL in, NULL out.
    """
    national_ok = c.rlike(NATIONAL) & (
        F.substring(c, 9, 1) == _check_letter(F.substring(c, 1, 8).try_cast("long"))
    )
    prefix_digit = F.instr(F.lit(FOREIGN_PREFIXES), F.substring(c, 1, 1)) - 1
    foreign_number = prefix_digit.cast("long") * 10_000_000 + F.substring(c, 2, 7).try_cast("long")
    foreign_ok = c.rlike(FOREIGN) & (F.substring(c, 9, 1) == _check_letter(foreign_number))
    company_ok = c.rlike(COMPANY)
    return F.when(c.isNull(), None).otherwise(
        F.coalesce(F.when(c.rlike(NATIONAL), national_ok)
                   .when(c.rlike(FOREIGN), foreign_ok)
                   .otherwise(company_ok), F.lit(False))
    )
