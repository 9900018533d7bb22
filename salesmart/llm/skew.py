"""Salted joins for heavily skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import shuffle_partitions

ROWS_PER_SALT = 256
SALTS_PER_PARTITION = 4


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    size: str = "size",
    how: str = "inner",
) -> DataFrame:
    """Perform a many-to-one join, salting hot keys so that no key overloads a task.

    `groups` is a materialized table with one row per join key, whose `size` column holds that key's
    row count in `df`. Rows with a hot key are salted by a hash of `spread_by`, and the matching
    group row is replicated for each salt. Only the hottest keys are broadcast, at most four per
    shuffle partition. All other groups are under a quarter of a partition and need no salting.
    """
    limit = shuffle_partitions(df.sparkSession) * SALTS_PER_PARTITION
    n_salts = F.greatest(
        F.least(F.ceil(F.col(size) / ROWS_PER_SALT), F.lit(limit)), F.lit(1)
    )
    hot_keys = groups.orderBy(F.desc(size), *keys).limit(limit)
    joined = df.join(
        F.broadcast(hot_keys.select(*keys, n_salts.alias("_salts"))), list(keys), "left"
    )
    salt = F.pmod(F.xxhash64(spread_by), F.coalesce("_salts", F.lit(1)))
    salted = joined.withColumn("_salt", salt).drop("_salts")
    replicated_groups = groups.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated_groups, [*keys, "_salt"], how).drop("_salt")
