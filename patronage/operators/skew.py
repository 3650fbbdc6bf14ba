"""Join and window optimisations for skewed data. None of them changes query results.

Inputs named ``materialised`` are scanned more than once, so materialise them before calling.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.basics import is_in_literals
from patronage.runtime import shuffle_partitions

HOT_KEY_ROWS = 5_000
HOT_KEY_SAMPLE = 0.01
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_KEYS = 2_000_000
MAX_BROADCAST_ROWS = 100_000


def has_hot_key(materialised: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate that matches hot keys, as estimated from a sample.

    A key dropped by the ``MAX_HOT_KEYS`` limit has at most ``1 / MAX_HOT_KEYS`` of the rows.
    """
    return is_in_literals(
        _key_hash_expr(keys), _estimate_hot_key_counts(materialised, keys)
    )


def salted_join(
    materialised: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an 'inner' or 'left' join to a lookup table with few rows per key, salting hot keys.

    The salt is derived from the source partition ID, so even identical rows are spread out.
    The lookup rows for a hot key are replicated once per salt.
    """
    num_salts = salts_per_key(materialised, keys)
    key_casts = {
        key: F.col(key).try_cast(materialised.schema[key].dataType) for key in keys
    }
    salt_values = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated = lookup.withColumns(key_casts).withColumn("salt", salt_values)
    salted = materialised.withColumn("salt", F.spark_partition_id() % num_salts)
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def salts_per_key(materialised: DataFrame, keys: Sequence[str]) -> Column:
    """Return each key's salt count, a power of two targeting about ``HOT_KEY_ROWS`` rows per salt.

    The total salt count therefore stays far below the row count for any shuffle partition count.
    """
    max_salts = 4 * shuffle_partitions(materialised.sparkSession)
    hashes_by_salt_count = defaultdict(list)
    for key_hash, row_count in _estimate_hot_key_counts(materialised, keys).items():
        hashes_by_salt_count[
            min(2 ** int(row_count / HOT_KEY_ROWS).bit_length(), max_salts)
        ].append(key_hash)
    cases = (
        F.when(is_in_literals(_key_hash_expr(keys), hashes), num_salts)
        for num_salts, hashes in hashes_by_salt_count.items()
    )
    return F.coalesce(*cases, F.lit(1))


def join_lookup_table(
    materialised: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table with few rows per key.

    Uses a broadcast join up to ``MAX_BROADCAST_ROWS`` lookup rows and a salted join above that.
    """
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return materialised.join(F.broadcast(lookup), list(keys), "left")
    return salted_join(materialised, lookup, keys, "left")


def prefilter_by_join_keys(
    df: DataFrame, materialised: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose join key is not in ``materialised`` to avoid shuffling them.

    Only 8-byte key hashes are broadcast. Above ``MAX_BROADCAST_KEYS``, ``df`` is left unfiltered.
    """
    if materialised.count() > MAX_BROADCAST_KEYS:
        return df
    key_hashes = F.broadcast(materialised.select(F.xxhash64(*keys).alias("key_hash")))
    return df.join(key_hashes, F.xxhash64(*keys) == F.col("key_hash"), "left_semi")


def _key_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _estimate_hot_key_counts(
    materialised: DataFrame, keys: Sequence[str]
) -> dict[int, float]:
    counts = (
        materialised.sample(HOT_KEY_SAMPLE, seed=0)
        .groupBy(F.expr(_key_hash_expr(keys)))
        .count()
    )
    hot_keys = counts.filter(f"count >= {HOT_KEY_ROWS * HOT_KEY_SAMPLE}").orderBy(
        F.desc("count")
    )
    return {
        key_hash: count / HOT_KEY_SAMPLE
        for key_hash, count in hot_keys.take(MAX_HOT_KEYS)
    }
