"""Change sets that describe an operator's table changes without writing them."""

from __future__ import annotations

from collections import ChainMap, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from wagemill.relational.keyed import anti_join, union_all
from wagemill.schema import Tables


class RequestsRejected(Exception):
    """Raised when a job in strict mode rejects requests. Describes the first rejected request."""

    def __init__(
        self,
        rejected_count: int,
        request_seq: int,
        outcome: str,
        error_code: int | None,
    ):
        reason = outcome if error_code is None else f"{outcome} ({error_code})"
        super().__init__(
            f"{rejected_count} rejected; the first is request {request_seq}: {reason}"
        )
        self.rejected = rejected_count
        self.request_seq = request_seq
        self.outcome = outcome
        self.error_code = error_code


@dataclass(frozen=True)
class TableEdit:
    """A row-level update or delete that rewrites only the files containing affected rows.

    ``apply`` transforms any subset of the table into its next version. Every row it changes must
    satisfy the ``where`` predicate and, if ``keys`` is given, match a row in one of its DataFrames.
    """

    apply: Callable[[DataFrame], DataFrame]
    keys: Sequence[DataFrame] = ()
    where: str = "true"


def delete_by_keys(keys_df: DataFrame) -> TableEdit:
    """Return an edit that deletes rows matching ``keys_df``, using all its columns as the join key."""
    return TableEdit(lambda df: anti_join(df, keys_df, keys_df.columns), [keys_df])


@dataclass(frozen=True)
class Change:
    """The changes an operator makes to a dataset. The input dataset is not modified.

    ``replaced`` holds full table overwrites, ``edited`` holds row-level updates and deletes, and
    ``appended`` holds new rows, which are applied last. ``rejects`` holds the requests that were
    not applied, with their ``outcome`` and ``error_code``. ``reports`` holds additional outputs
    to publish alongside the tables. ``result`` is returned to the caller; ``shows_whole_table``
    marks a result that covers a full table and is too large to persist with a small change.
    """

    result: DataFrame | None = None
    replaced: Tables = field(default_factory=dict)
    edited: Mapping[str, TableEdit] = field(default_factory=dict)
    appended: Tables = field(default_factory=dict)
    rejects: DataFrame | None = None
    reports: Tables = field(default_factory=dict)
    shows_whole_table: bool = False

    def applied_to(self, tables: Tables) -> Tables:
        """Return the tables with this change set applied, without writing anything."""
        updated_tables = ChainMap(dict(self.replaced), tables)
        for name, edit in self.edited.items():
            updated_tables[name] = edit.apply(updated_tables[name])
        for name, df in self.appended.items():
            updated_tables[name] = (
                updated_tables[name].unionByName(df) if name in updated_tables else df
            )
        return updated_tables

    def raise_on_rejects(self) -> None:
        """Raise ``RequestsRejected`` if any request was rejected."""
        if self.rejects is None:
            return
        first_reject_col = F.min(struct("request_seq", "outcome", "error_code"))
        rejected_count, first_reject = self.rejects.agg(
            count("*"), first_reject_col
        ).first()
        if rejected_count:
            raise RequestsRejected(rejected_count, *first_reject)


def merge_changes(base: Change, *others: Change) -> Change:
    """Merge the table changes of ``others`` into ``base``. Only appends may target the same table."""
    changes = base, *others
    appends_by_table = defaultdict(list)
    for change in changes:
        for name, df in change.appended.items():
            appends_by_table[name].append(df)
    return replace(
        base,
        replaced={
            name: df for change in changes for name, df in change.replaced.items()
        },
        edited={
            name: edit for change in changes for name, edit in change.edited.items()
        },
        appended={name: union_all(dfs) for name, dfs in appends_by_table.items()},
    )
