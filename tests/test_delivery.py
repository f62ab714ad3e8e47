"""Tests for batched delivery and the sync error table."""

from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import PythonException

from salesops.jobs.delivery import deliver_rows, settle_replies
from salesops.queries.defaults import NOW
from salesops.sources.tables import SYNC_ERRORS, Table
from tests.support import NOON, make_sync_error, values

LOG = Table("log")


def test_non_transient_errors_and_incomplete_responses_are_not_retried(
    spark, store_of, tmp_path
):
    def failing_writer(batch):
        (tmp_path / f"{uuid4().hex}.call").touch()
        raise KeyError("not transient")

    store = store_of()
    df = spark.range(0, 3, numPartitions=1)
    with pytest.raises(PythonException, match="not transient"):
        deliver_rows(store, LOG, df, failing_writer)
    assert len(list(tmp_path.glob("*.call"))) == 1
    with pytest.raises(PythonException, match="1 replies to 3 rows"):
        deliver_rows(store, LOG, df, lambda batch: [(True, None, None)])


def test_reading_responses_does_not_resend_batches(spark, store_of, tmp_path):
    def counting_writer(batch):
        Path(tmp_path, f"{uuid4().hex}.call").touch()
        return [(True, None, None)] * len(batch)

    df = spark.range(0, 51, numPartitions=1)
    responses_df = deliver_rows(store_of(), LOG, df, counting_writer, batch_size=25)
    assert responses_df.count() == len(responses_df.collect()) == 51
    assert len(list(tmp_path.glob("*.call"))) == 3


def test_updated_sync_error_keeps_payload_and_new_error_gets_higher_id(store_of):
    failure = {"entity": "SALE", "batch_id": 1, "written_dttm": NOON, "success": False}
    store = store_of(
        ledger=[make_sync_error(7, "SALE", "1", store_nbr=600001, status_code="OLD")],
        replies=[
            failure
            | {
                "result_seq": n,
                "record_key": str(n),
                "errors": [{"status_code": "NEW"}],
            }
            for n in (1, 2)
        ],
    )
    settle_replies(store, NOW)
    sync_errors = values(
        store.read(SYNC_ERRORS),
        "record_key",
        "status_code",
        "store_nbr",
        "error_id > 7",
    )
    assert sync_errors == [("1", "NEW", 600001, False), ("2", "NEW", None, True)]
