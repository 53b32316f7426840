"""Join helpers for skewed keys and for inputs that may be small enough to broadcast."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.storage.scratch import materialize

# The number of salt buckets for a hot join key.
SALTS = 256
# Tables of fixed-width rows are broadcast up to this many rows; larger ones are shuffled.
BROADCAST_ROWS_SETTING = "spark.farehouse.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000
# The maximum Bloom filter size in words (one per row). More ids raise the false positive rate.
SIEVE_WORDS = 500_000


def skew_join_condition(left: Column, right: Column) -> Column:
    """Build `left == right` in a form that lets adaptive query execution (AQE) split hot keys.

    Spark splits a skewed partition only if both sides are shuffled directly below the join. A side
    already partitioned on the key by a window or aggregate is not reshuffled unless the join has an
    extra key. That key also stops a later aggregate from relying on the join's partitioning.
    """
    return (left == right) & (F.xxhash64(left) == F.xxhash64(right))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a narrow, materialized DataFrame can be broadcast. Triggers a count."""
    max_rows = df.sparkSession.conf.get(
        BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)
    )
    return df.count() <= int(max_rows)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a narrow, materialized DataFrame if small, to avoid shuffling the other side."""
    return F.broadcast(df) if is_broadcastable(df) else df


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join `df` on the single column of `ids`, whose values should be unique."""
    (id_column,) = ids.columns
    join_condition = skew_join_condition(F.col(id_column), F.col("_wanted"))
    return df.join(ids.toDF("_wanted"), join_condition, "semi")


@dataclass(frozen=True)
class KeySet:
    """A materialized set of keys for filtering a table without a full shuffle.

    Small sets are broadcast. For larger sets, a Bloom filter of the ids (`sieve`) is broadcast
    instead. Only the rows that pass it are shuffled and compared with the actual keys.
    """

    keys: DataFrame
    sieve: DataFrame | None

    @classmethod
    def of(cls, keys: DataFrame) -> KeySet:
        """Build a key set. The first column must be an id typed as in the tables to be filtered."""
        if is_broadcastable(keys):
            return cls(F.broadcast(keys), None)
        word_index, bit_mask = _bloom_filter_position(keys.columns[0])
        bloom_df = keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
        return cls(keys, F.broadcast(materialize(bloom_df)))

    def candidates(self, df: DataFrame, *key: str) -> DataFrame:
        """Return the matching rows, possibly with false positives, without a shuffle."""
        if self.sieve is None:
            return df.join(self.keys.toDF(*key), list(key), "semi").select(*df.columns)
        return self._sifted(df, key[0], "semi")

    def matching(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return the rows whose id is in the set. The keys must be ids only, and should be unique.

        Each task builds a hash table from its partition of ids and probes it with the much wider
        rows, which avoids sorting them.
        """
        ids = self.keys.toDF(id_column)
        if self.sieve is None:
            return filter_by_ids(df, ids)
        return filter_by_ids(
            self._sifted(df, id_column, "semi"), ids.hint("shuffle_hash")
        )

    def others(self, df: DataFrame, *key: str) -> DataFrame:
        """Return the rows whose key is not in the set (an anti join)."""
        unshuffled_df, shuffled_df = self.others_apart(df, *key)
        return shuffled_df.unionByName(unshuffled_df)

    def others_apart(self, df: DataFrame, *key: str) -> tuple[DataFrame, DataFrame]:
        """Return the result of `others` split into (unshuffled rows, shuffled rows)."""
        keys = self.keys.toDF(*key)
        if self.sieve is None:
            unshuffled_df = df.join(keys, list(key), "anti")
            return unshuffled_df, unshuffled_df.limit(0)
        false_positives_df = self._sifted(df, key[0], "semi").join(
            keys, list(key), "anti"
        )
        return self._sifted(df, key[0], "anti"), false_positives_df

    def _sifted(self, df: DataFrame, id_column: str, how: str) -> DataFrame:
        word_index, bit_mask = _bloom_filter_position(id_column)
        might_contain = (F.col("_word") == word_index) & (
            F.col("_bits").bitwiseAND(bit_mask) == bit_mask
        )
        return df.join(self.sieve, might_contain, how)


def _bloom_filter_position(id_column: str) -> tuple[Column, Column]:
    """Return the index of an id's 64-bit word and a mask of three hashed bit positions in it."""
    hash_expr = f"xxhash64(`{id_column}`)"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    return F.expr(f"pmod({hash_expr}, {SIEVE_WORDS})"), F.expr(" | ".join(bit_exprs))


def salted_left_join(
    left_df: DataFrame, right_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join with salting for hot keys on the *right* side, which AQE cannot split.

    The right rows are salted by `spread_by`. A left row is replicated only for the salts that occur
    for its key, so regular keys are not replicated across every bucket.
    """
    salted_df = right_df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), SALTS))
    salts_df = salted_df.select(F.col(key).alias("_salted_key"), "_salt").distinct()
    return (
        left_df.join(
            salts_df, skew_join_condition(F.col(key), F.col("_salted_key")), "left"
        )
        .join(salted_df, [key, "_salt"], "left")
        .drop("_salted_key", "_salt")
    )
