"""Seeded synthetic values derived from (seed, row number).

Every value is a hash of the seed, a per-column salt and the row number,
so the same parameters give the same rows however the job is partitioned,
and no state is shared between tasks.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column

# Word pieces for made-up e-mail addresses (not real people or domains).
NAME_PARTS = ["al", "bo", "ca", "da", "el", "fa", "gi", "ha", "io", "ju", "ka", "lu",
              "ma", "ne", "ol", "pa", "qu", "ri", "sa", "to", "ul", "va", "wi", "xe",
              "yo", "za"]
SEPARATORS = ["", ".", "_", "-"]
DOMAINS = ["mail.example", "post.example", "inbox.example", "letters.example",
           "webmail.test", "corp.invalid"]


def hash64(seed: int, salt: str, row: Column) -> Column:
    """A 64-bit hash of (seed, salt, row number)."""
    return F.xxhash64(F.lit(seed), F.lit(salt), row)


def uniform_int(seed: int, salt: str, row: Column, size: int | Column) -> Column:
    """An integer uniform on [0, size)."""
    n = size if isinstance(size, Column) else F.lit(size)
    return F.pmod(hash64(seed, salt, row), n.cast("bigint"))


def _hex16(h: Column) -> Column:
    return F.lpad(F.lower(F.hex(h)), 16, "0")


def uuid4_text(seed: int, row: Column) -> Column:
    """Lower-case version-4 UUID text built from two 64-bit hashes."""
    s = F.concat(_hex16(hash64(seed, "uuid-hi", row)), _hex16(hash64(seed, "uuid-lo", row)))
    variant = F.substring(F.lit("89ab"),
                          (F.pmod(F.conv(F.substring(s, 17, 1), 16, 10).cast("int"), F.lit(4)) + 1), 1)
    return F.concat_ws("-",
                       F.substring(s, 1, 8), F.substring(s, 9, 4),
                       F.concat(F.lit("4"), F.substring(s, 14, 3)),
                       F.concat(variant, F.substring(s, 18, 3)),
                       F.substring(s, 21, 12))


def pick(values: list[str] | Column, index: Column) -> Column:
    """Element ``index`` (0-based) of a literal list or an array column."""
    arr = values if isinstance(values, Column) else F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (index + 1).cast("int"))


def email(seed: int, row: Column) -> Column:
    """A made-up address local@domain; addresses repeat across rows."""
    def part(i):
        return pick(NAME_PARTS, uniform_int(seed, f"email-{i}", row, len(NAME_PARTS)))
    digits = uniform_int(seed, "email-n", row, 1000)
    local = F.concat(part(1), part(2), pick(SEPARATORS, uniform_int(seed, "email-sep", row, len(SEPARATORS))),
                     part(3), part(4),
                     F.when(uniform_int(seed, "email-d", row, 2) == 0, digits.cast("string")).otherwise(F.lit("")))
    return F.concat(local, F.lit("@"), pick(DOMAINS, uniform_int(seed, "email-dom", row, len(DOMAINS))))
