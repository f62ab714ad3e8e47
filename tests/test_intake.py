"""Tests for the typed load, change feed ingestion and the incremental copy."""

from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from salesops.jobs.incremental import IncrementalCopy
from salesops.plans.sales import get_changed_sales
from salesops.sources.tables import ORDERS
from tests.support import (
    DAY,
    NOON,
    cafe,
    change,
    day_id,
    member,
    merge,
    order,
    values,
)


def get_input_dirs(df):
    return {"/".join(Path(file).parts[-3:-1]) for file in df.inputFiles()}


@pytest.fixture
def warehouse(store_of):
    day_ids = (day_id(DAY), day_id(DAY) + 1, None, 424242)
    orders = [
        order(n, day_dw_id=day, pos_ord_comments='a\n"b"')
        for n, day in enumerate(day_ids)
    ]
    return store_of(orders=orders, cafes=[cafe(1)], members=[member(1)])


def test_copy_failure_before_saving_watermark_does_not_lose_or_duplicate_rows(store_of):
    timestamps = [NOON + timedelta(days=n) for n in range(4)]
    store = store_of(
        orders=[order(n, update_dttm=ts) for n, ts in enumerate([*timestamps, None])]
    )
    copy_job = IncrementalCopy(store)
    copy_job.sync(timestamps[0])
    with patch.object(copy_job, "store_time", side_effect=OSError), pytest.raises(
        OSError
    ):
        copy_job.sync(timestamps[1])
    assert store.last_run(copy_job.job).time == timestamps[0]
    copy_job.sync(timestamps[2])
    assert values(store.read(copy_job.target), "cafe_ord_dw_id") == [0, 1, 2]
    assert store.last_run(copy_job.job)[:2] == (timestamps[2], timestamps[0])
