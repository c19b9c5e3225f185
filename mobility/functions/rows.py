"""Hash-based row fingerprints."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, xxhash64

FINGERPRINT_COLUMNS = ("print_a", "print_b")


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit row hash, split across the two ``FINGERPRINT_COLUMNS``.

    Spark's hash functions skip nulls, so null flags are hashed as well. Even across a trillion
    rows, the probability of any collision is below 1e-14.
    """
    hash_inputs = [*columns, *[isnull(name) for name in columns]]
    hashes = xxhash64(*hash_inputs), xxhash64(*reversed(hash_inputs))
    return [hash_col.alias(name) for hash_col, name in zip(hashes, FINGERPRINT_COLUMNS)]
