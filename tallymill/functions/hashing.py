"""Hash functions that are deterministic across processes and runs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    conv,
    expr,
    length,
    lit,
    pmod,
    sha2,
    shiftleft,
    shiftright,
    substring,
    xxhash64,
)

from tallymill.functions.columns import ColumnOrName, as_column


def _hex_slice_to_long(digest: Column, start: int, end: int) -> Column:
    return conv(substring(digest, start + 1, end - start), 16, 10).cast("long")


def _sha256(item: ColumnOrName) -> Column:
    return sha2(as_column(item).cast("string"), 256)


def sha256_prefix(item: ColumnOrName) -> Column:
    """Hash the item as a string and return the first 32 bits of its SHA-256 digest as an unsigned integer."""
    return _hex_slice_to_long(_sha256(item), 0, 8)


def sha256_bucket(item: ColumnOrName, n_buckets: int) -> Column:
    """Hash the item as a string and return its full SHA-256 digest modulo ``n_buckets``, using long division."""
    if not 1 <= n_buckets <= 2**31:
        raise ValueError("n_buckets must lie between 1 and 2**31")
    digest, remainder = _sha256(item), expr("0L")
    digits_per_chunk = (63 - n_buckets.bit_length()) // 4
    for start in range(0, 64, digits_per_chunk):
        end = min(start + digits_per_chunk, 64)
        remainder = pmod(
            shiftleft(remainder, 4 * (end - start))
            + _hex_slice_to_long(digest, start, end),
            n_buckets,
        )
    return remainder.cast("int")


def length_bucket(item: ColumnOrName, n_buckets: int) -> Column:
    """Return the item's string length modulo ``n_buckets``, a deliberately poor hash used as a baseline."""
    return pmod(length(as_column(item).cast("string")), n_buckets)


def seeded_hash(item: ColumnOrName, seed: int) -> Column:
    """Return a fast 64-bit hash of the item cast to string, so 7 hashes the same as an int, bigint or string."""
    return xxhash64(lit(seed), as_column(item).cast("string"))


def hash_to_unit_interval(hash64: ColumnOrName) -> Column:
    """Map a signed 64-bit hash to the open interval (0, 1), preserving order."""
    return (shiftright(hash64, 12) + (2**51 + 0.5)) / 2.0**52
