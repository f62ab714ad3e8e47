"""Incrementally replicate a source table by reading only changed rows."""

from datetime import datetime

from salesops.functions.dates import changed_since
from salesops.sources.store import Store
from salesops.sources.tables import ORDERS, Table


class IncrementalCopy:
    """An incremental copy of a keyed table with an `update_dttm`. All state is kept in the store.

    Each run writes its rows before advancing the watermark. If it fails in between, the next run
    rereads those rows and upserts them by key, so none are lost or duplicated.
    """

    def __init__(self, store: Store, table: Table = ORDERS):
        self.store = store
        self.table = table
        self.target = Table(
            f"{table.name}_copy", key=table.key, part_column=table.part_column
        )
        self.job = f"copy_{table.name}"

    def sync(self, now: datetime) -> None:
        """Upsert changes up to `now`, which must be captured before reading so none are missed."""
        is_changed = changed_since(
            "update_dttm", self.store.last_run(self.job).time, now
        )
        changed_df = self.store.read(self.table).where(is_changed)
        with self.store.run(self.job) as run:
            run.amend(self.target, changed_df)
        self.store_time(now)

    def store_time(self, now: datetime) -> None:
        """Save `now` as the watermark for the next run."""
        self.store.set_last_run(self.job, now)
