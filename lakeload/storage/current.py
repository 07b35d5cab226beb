"""Versioned current-state tables with one row per key."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from lakeload.storage.tables import StorageArea, Table, quote_identifier

# Maximum number of deltas merged on read. The next upsert compacts them into a full snapshot.
MAX_DELTAS = 16

_REVISION_COLUMNS = ("revision", "base_revision", "change_id")
_RULE_PROPERTY = "lakeload.delta_rule"

# Takes the existing and incoming rows as structs, either of which may be null, and returns the row to keep.
Resolver = Callable[[Column, Column], Column]


class Revision(NamedTuple):
    """A committed change: a full snapshot if ``number`` equals ``base``, otherwise a delta on top of ``base``."""

    number: int
    base: int
    change_id: str


class CurrentTable:
    """A table that writes each change as a new revision and exposes the latest commit through the view ``name``.

    A failed change therefore leaves the table intact. The previous revision is retained for in-flight
    readers. Rows are bucketed by key, so neither a merge nor the view shuffles existing rows.
    ``buckets`` applies only to a new table: an existing one keeps its bucket count, which readers rely on.

    A caller that may replay its last change, such as a stream after a crash, should pass a ``change_id`` to
    make the write idempotent. Incoming rows must have the table's columns and unique keys.
    """

    def __init__(self, area: StorageArea, name: str, key: str, buckets: int) -> None:
        table = Table(area, f"{name}__revisions", _REVISION_COLUMNS, key)
        self.name = name
        self.key = key
        self.buckets = table.stored_buckets() or buckets
        self._table = replace(table, buckets=self.buckets)

    def revisions(self) -> list[Revision]:
        """Return the committed revisions, oldest first."""
        return sorted(
            Revision(int(number), int(base), change_id)
            for number, base, change_id in self._table.partitions()
        )

    def read(self) -> DataFrame:
        """Read the table as of the latest revision."""
        return self._table.spark.sql(self._select(self.revisions()[-1]))

    def publish(self, df: DataFrame, change_id: str | None = None) -> None:
        """Replace the table's contents with ``df``."""
        self._commit(df.repartition(self.buckets, self.key), change_id)

    def upsert(
        self,
        changes: DataFrame,
        order_by: Sequence[str],
        summed: Sequence[str] = (),
        change_id: str | None = None,
        max_deltas: int = MAX_DELTAS,
    ) -> None:
        """Upsert ``changes`` as a merge-on-read delta. Existing rows are only read or rewritten on compaction.

        An incoming row replaces the row with the same key if it is strictly greater by ``order_by``. The
        ``summed`` columns accumulate either way.
        """
        merge_rule = json.dumps({"order": list(order_by), "summed": list(summed)})
        revisions = self.revisions()
        if revisions and change_id not in [
            revision.change_id for revision in revisions
        ]:
            is_same_rule = self._table.properties().get(_RULE_PROPERTY) == merge_rule
            if revisions[-1].number - revisions[-1].base >= (
                max_deltas if is_same_rule else 1
            ):
                self._commit(self.read(), None)
            if not is_same_rule:
                self._table.set_properties({_RULE_PROPERTY: merge_rule})
        self._commit(
            changes.repartition(self.buckets, self.key),
            change_id,
            is_delta=bool(revisions),
        )

    def merge(
        self, changes: DataFrame, resolver: Resolver, change_id: str | None = None
    ) -> None:
        """Rewrite the table, applying ``resolver`` to every key. Suited to table-sized changes, such as snapshots."""
        df = changes.repartition(self.buckets, self.key)
        if self.revisions():
            existing_df = self.read()
            row = struct(*existing_df.drop(self.key).columns)
            incoming_df = df.select(self.key, row.alias("new"))
            joined_df = existing_df.select(self.key, row.alias("old")).join(
                incoming_df, self.key, "full"
            )
            df = joined_df.select(
                self.key, resolver(col("old"), col("new")).alias("row")
            ).select(self.key, "row.*")
        self._commit(df, change_id)

    def _commit(
        self, df: DataFrame, change_id: str | None, is_delta: bool = False
    ) -> None:
        revisions = self.revisions()
        if change_id not in [revision.change_id for revision in revisions]:
            number = revisions[-1].number + 1 if revisions else 1
            new_rev = Revision(
                number,
                revisions[-1].base if is_delta else number,
                change_id or uuid.uuid4().hex[:12],
            )
            literals = (
                lit(new_rev.number).cast("long"),
                lit(new_rev.base).cast("long"),
                lit(new_rev.change_id),
            )
            if not self._table.overwrite(
                df.withColumns(dict(zip(_REVISION_COLUMNS, literals, strict=True)))
            ):
                self._table.add_empty_partitions([tuple(map(str, new_rev))])
            revisions.append(new_rev)

        self._table.area.define_view(self.name, self._select(revisions[-1]))
        oldest_retained = revisions[-2:][0].base
        self._table.drop_partitions(
            [tuple(map(str, rev)) for rev in revisions if rev.number < oldest_retained]
        )

    def _select(self, revision: Revision) -> str:
        """Build the SQL query that reads the table as of ``revision``."""
        columns = self._table.data_schema().names
        from_clause = f"FROM {self._table.full_name} WHERE revision BETWEEN {revision.base} AND {revision.number}"
        if revision.number == revision.base:
            return f"SELECT {', '.join(map(quote_identifier, columns))} {from_clause}"

        merge_rule = json.loads(self._table.properties()[_RULE_PROPERTY])
        sort_key = f"struct({', '.join(map(quote_identifier, merge_rule['order']))}, -revision)"
        latest_row = (
            f"max_by(struct({', '.join(map(quote_identifier, columns))}), {sort_key})"
        )
        exprs = {name: f"{latest_row}.{quote_identifier(name)}" for name in columns}
        exprs |= {
            name: f"sum({quote_identifier(name)})" for name in merge_rule["summed"]
        } | {self.key: quote_identifier(self.key)}
        select_list = ", ".join(
            f"{expr} AS {quote_identifier(name)}" for name, expr in exprs.items()
        )
        return (
            f"SELECT {select_list} {from_clause} GROUP BY {quote_identifier(self.key)}"
        )
