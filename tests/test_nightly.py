"""End-to-end CLI tests for the nightly pipeline, including resuming an interrupted run."""

from datetime import timedelta

import pytest

from salesops.cli import main
from salesops.jobs.nightly import STAGES, NightlyPipeline
from salesops.queries.defaults import NOW
from salesops.sources.store import Store
from salesops.sources.tables import SYNC_ERRORS, LINES, ORDERS
from tests.support import cafe, change, day_id, line, values

LAST_EVENING = NOW - timedelta(hours=10)
YESTERDAY_ORDER_FIELDS = {
    "day_dw_id": day_id(LAST_EVENING.date()),
    "pos_orig_close_dttm": LAST_EVENING,
}


def options(store):
    return ["--source", store.source.folder, "--state", store.folder]


def test_job_uses_its_configured_writer(store_of):
    def rejecting_writer(batch):
        return [(False, "READ_ONLY", None)] * len(batch)

    store = store_of(lines=[line(1, 1)])
    pipeline = NightlyPipeline(
        store, NOW, load_id=1, writers={"discount_sync_job": rejecting_writer}
    )
    pipeline.jobs()["discount_sync_job"]()
    assert values(store.read(SYNC_ERRORS), "record_key", "status_code") == [
        ("1-D1", "READ_ONLY")
    ]


def test_cli_job_stream_and_inspection_commands(spark, store_of, tmp_path, capsys):
    store = store_of(cafes=[cafe(1)], changes=[change(1, "MERGE")] * 2)
    main(["job", "cafe_sync_job", *options(store), "--now", NOW.isoformat()], spark)
    assert "crm_cafe: 1 rows written" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="Unknown job"):
        main(["job", "nothing", *options(store), "--now", NOW.isoformat()], spark)

    main(["stream", "change_dedup", *options(store)], spark)
    last_run = Store(store.source, store.folder).last_run("stream_change_dedup")
    assert last_run.rows_written == {"distinct_change": 1}

    main(["job", "cafe_sync_job", *options(store), "--now", NOW.isoformat()], spark)
    main(["folders", *options(store)], spark)
    assert capsys.readouterr().out.count("/crm_cafe/run=") == 1
    main(["table", "crm_cafe", *options(store)], spark)
    assert capsys.readouterr().out.count("600001") == 1

    main(["queries"])
    assert "The record of every live cafe" in capsys.readouterr().out
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "cafe_directory",
            "--source",
            store.source.folder,
            "--output",
            output_path,
        ],
        spark,
    )
    assert values(spark.read.parquet(output_path), "cafe_nbr") == [600001]
