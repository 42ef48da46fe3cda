"""Hashes for output placement and reproducible sampling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648
_TWO_53 = 9007199254740992


def java_string_hash(s: Column) -> Column:
    """Signed 32-bit ``h = 31*h + c`` over the UTF-16 code units of ``s`` (0 for empty).

    Each step is reduced modulo 2^32 so the long arithmetic never overflows; the result is
    shifted back to the signed 32-bit range. Null input gives null.
    """
    units_hex = F.hex(F.encode(s, "UTF-16BE"))
    n_units = (F.length(units_hex) / 4).cast("int")
    unsigned = F.aggregate(
        F.sequence(F.lit(0), n_units - 1),
        F.lit(0).cast("long"),
        lambda h, i: F.pmod(h * 31 + F.conv(units_hex.substr(i * 4 + 1, F.lit(4)), 16, 10).cast("long"),
                            F.lit(_TWO_32)),
    )
    unsigned = F.when(n_units > 0, unsigned).otherwise(F.lit(0).cast("long"))
    signed = F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)
    return F.when(s.isNotNull(), signed.cast("int"))


def city_bucket(city: Column, n: int = 6) -> Column:
    """Output bucket of a city: ``abs(hash % n)`` with the sign-keeping remainder; null gives 0."""
    h = java_string_hash(city)
    return F.coalesce(F.abs(h % n), F.lit(0)).cast("int")


def uniform_draw(seed: int, *keys: Column) -> Column:
    """A reproducible draw in [0, 1) that depends only on ``seed`` and the key columns.

    The 64-bit xxhash of the seed and keys is reduced to 53 bits, so the draw is uniform in
    double precision; nulls and empty text hash differently.
    """
    h = F.xxhash64(F.lit(int(seed)).cast("long"), *keys)
    return F.pmod(h, F.lit(_TWO_53)).cast("double") / float(_TWO_53)
