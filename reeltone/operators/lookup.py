"""Broadcast and salted joins between a large, skewed table of words and a lookup table of any size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.storage import materialize_with_totals

# Building a broadcast holds several copies in one process: the rows, the hash table and the serialized form.
MAX_BROADCAST_BYTES = 32 * 2**20

# Per-row and per-field overhead in a hash table, excluding string data.
ROW_OVERHEAD_BYTES = 48
FIELD_BYTES = 8

# Minimum number of salt buckets per key. The shuffle partition count is used if it is larger.
MIN_SALTS = 32

# Percentile accuracy for the cutoff between hot and rare keys. The rank error is at most key count / accuracy.
CUT_ACCURACY = 100_000


@dataclass(frozen=True)
class Lookup:
    """A flat lookup table with one row per ``key``, along with its size statistics.

    ``rarity`` optionally names a numeric column, such as an IDF, that is lowest for the most frequent keys.
    """

    table: DataFrame
    key: str
    n_rows: int
    n_bytes: int
    rarity: str | None = None

    @classmethod
    def of(cls, table: DataFrame, key: str, rarity: str | None = None) -> Lookup:
        """Materialize a table to shared storage and compute its size in the same pass."""
        materialized_df, size = materialize_with_totals(
            table, *_build_size_aggregates(table)
        )
        return cls(materialized_df, key, *size, rarity)

    @classmethod
    def of_stored(cls, table: DataFrame, key: str) -> Lookup:
        """Create a lookup from a table already in shared storage, computing its size without copying it."""
        return cls(table, key, *table.agg(*_build_size_aggregates(table)).first())

    @classmethod
    def per_group(
        cls, table: DataFrame, key: str, group_by: str, group_names: Sequence[str]
    ) -> dict[str, Lookup]:
        """Split on column ``group_by`` into a lookup for each of ``group_names``, computing sizes in one pass."""
        grouped = table.filter(F.col(group_by).isin(*group_names)).groupBy(group_by)
        sizes = {
            name: size
            for name, *size in grouped.agg(
                *_build_size_aggregates(table.drop(group_by))
            ).collect()
        }
        return {
            name: cls(
                table.filter(F.col(group_by) == name).drop(group_by),
                key,
                *sizes.get(name, (0, 0)),
            )
            for name in group_names
        }

    @property
    def is_small(self) -> bool:
        """Whether the whole table fits within the broadcast limit."""
        return can_broadcast(self)

    def select(self, *columns: str) -> Lookup:
        """Keep only the key and the named columns."""
        rarity = self.rarity if self.rarity in columns else None
        return replace(self, table=self.table.select(self.key, *columns), rarity=rarity)

    def attach_to(
        self, rows: DataFrame, spread_by: Sequence[Column | str], how: str = "left"
    ) -> DataFrame:
        """Add the lookup columns to ``rows`` with a ``left`` or ``inner`` join on the key.

        A small table is broadcast to avoid shuffling ``rows``. For a larger table with a ``rarity``
        column, only the hot keys are broadcast. This rescans ``rows`` but leaves few to shuffle.
        The rest are joined on the key and a salt derived from ``spread_by``, such as a document id,
        to avoid skew. Each lookup row is replicated only for the salts that occur with its key.
        """
        if self.is_small:
            return rows.join(F.broadcast(self.table), self.key, how)
        if (hot_df := self._common_part) is None:
            return self._salted_join(rows, spread_by, how)
        remaining_df = rows.join(
            F.broadcast(hot_df.select(self.key)), self.key, "left_anti"
        )
        return rows.join(F.broadcast(hot_df), self.key).unionByName(
            self._salted_join(remaining_df, spread_by, how)
        )

    @cached_property
    def _common_part(self) -> DataFrame | None:
        """The hot-key rows, targeting half the broadcast limit. ``None`` if there are none or they exceed the limit."""
        if self.rarity is None:
            return None
        fraction = MAX_BROADCAST_BYTES / self.n_bytes / 2
        cutoff = self.table.agg(
            F.percentile_approx(self.rarity, fraction, CUT_ACCURACY)
        ).scalar()
        hot_lookup = Lookup.of(self.table.filter(F.col(self.rarity) < cutoff), self.key)
        return hot_lookup.table if hot_lookup.n_rows and hot_lookup.is_small else None

    def _salted_join(
        self, rows: DataFrame, spread_by: Sequence[Column | str], how: str
    ) -> DataFrame:
        n_salts = max(
            MIN_SALTS, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        salted_df = rows.withColumn("_salt", F.pmod(F.hash(*spread_by), F.lit(n_salts)))
        replicated_df = (
            salted_df.select(self.key, "_salt")
            .distinct()
            .join(self.table.hint("merge"), self.key)
        )
        return salted_df.join(
            replicated_df.hint("merge"), [self.key, "_salt"], how
        ).drop("_salt")


def can_broadcast(*lookups: Lookup) -> bool:
    """Return whether the combined size of the lookups is within the broadcast limit."""
    return sum(lookup.n_bytes for lookup in lookups) <= MAX_BROADCAST_BYTES


def _build_size_aggregates(table: DataFrame) -> list[Column]:
    """Return aggregate expressions for a table's row count and estimated hash table size in bytes."""
    fixed_bytes = ROW_OVERHEAD_BYTES + FIELD_BYTES * len(table.columns)
    lengths_sql = "".join(
        f" + nvl(octet_length(`{name}`), 0)"
        for name, dtype in table.dtypes
        if dtype == "string"
    )
    return [F.count("*"), F.expr(f"nvl(sum({fixed_bytes}{lengths_sql}), 0)")]
