"""Helpers for writing small source tables and for comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import cache
from io import StringIO
from pathlib import Path
from typing import Any
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesops.operators import sizes, skew
from salesops.sources import tables
from salesops.sources.files import SharedPath
from salesops.sources.tables import Table

Rows = Sequence[Mapping[str, Any]]

SOURCE_TABLES = {
    "orders": tables.ORDERS,
    "lines": tables.LINES,
    "members": tables.MEMBERS,
    "cafes": tables.CAFES,
    "lookup": tables.LOOKUP,
    "spans": tables.ASSIGNMENTS,
    "queue": tables.MERGE_QUEUE,
    "crm": tables.CRM_RECORDS,
    "accounts": tables.CHARGE_ACCOUNTS,
    "changes": tables.CHANGES,
    "ledger": tables.SYNC_ERRORS,
    "replies": tables.CRM_WRITE_RESULTS,
    "payloads": tables.SYNC_ERROR_PAYLOADS,
    "order_updates": tables.ORDER_UPDATES,
    "request_updates": tables.REQUEST_UPDATES,
    "next_changes": tables.NEXT_CHANGES,
}

DAY = date(2025, 4, 20)
NOON = datetime(2025, 4, 20, 12)
PICKUP, DINE_IN, HUB, TILL, VALID, VOID, COUPON, SOUP = range(1, 9)


def day_id(day: date) -> int:
    return day.toordinal()


LOOKUP_ROWS = [
    {"dw_id": PICKUP, "dim_name": "ord_dest", "code": "8", "label": "Pickup"},
    {"dw_id": DINE_IN, "dim_name": "ord_dest", "code": "1", "label": "Dine In"},
    {"dw_id": HUB, "dim_name": "ord_src_sys", "label": "CATERING_3_0"},
    {"dw_id": TILL, "dim_name": "ord_src_sys", "label": "POS"},
    {"dw_id": VALID, "dim_name": "ord_status", "label": "Valid"},
    {"dw_id": VOID, "dim_name": "ord_status", "label": "Void"},
    {"dw_id": COUPON, "dim_name": "line_item", "code": "D1", "label": "DISCOUNT"},
    {"dw_id": SOUP, "dim_name": "line_item", "code": "S1", "label": "FOOD"},
    {"dw_id": 9, "dim_name": "tracked_discount", "code": "D1"},
    {"dw_id": 10, "dim_name": "call_type", "code": "Call", "label": "TASK"},
    {"dw_id": 11, "dim_name": "call_type", "code": "Visit", "label": "EVENT"},
    *(
        {"dw_id": day_id(day), "dim_name": "day", "day_date": day}
        for day in (date(2025, 1, 25) + timedelta(days=n) for n in range(100))
    ),
]


def order(order_id: int, member: int | None = 1, **columns: Any) -> dict[str, Any]:
    """Build a catering order row for cafe 1 on `DAY`. `columns` override the defaults."""
    return {
        "cafe_ord_dw_id": order_id,
        "pos_ord_nbr": order_id,
        "day_dw_id": day_id(DAY),
        "cafe_dw_id": 1,
        "catering_member_dw_id": member,
        "bus_segment_dw_id": 3,
        "ord_dest_dw_id": PICKUP,
        "ord_src_sys_dw_id": HUB,
        "std_ord_status_dw_id": VALID,
        "pos_orig_close_dttm": NOON,
        "insert_dttm": NOON,
        "update_dttm": NOON,
        "version": 0,
        "tot_txn_usd_amt": Decimal(10),
        **columns,
    }


def line(
    line_id: int, order_id: int, member: int | None = 1, **columns: Any
) -> dict[str, Any]:
    """Build a tracked discount line item consistent with `order(order_id)`."""
    line_fields = {
        "cafe_ord_line_item_dw_id": line_id,
        "std_line_dw_id": COUPON,
        "disc_loc_amt": Decimal(1),
    }
    return order(order_id, member) | line_fields | columns


def member(member_id: int, **columns: Any) -> dict[str, Any]:
    """Build a member row with a self-referencing xref and customer number 100 + `member_id`."""
    return {
        "catering_member_dw_id": member_id,
        "catering_member_dw_id_xref": member_id,
        "catering_cust_nbr": 100 + member_id,
        "hub_cust_id": f"H{member_id}",
        "update_dttm": NOON,
        "version": 0,
        **columns,
    }


def cafe(cafe_id: int, **columns: Any) -> dict[str, Any]:
    """Build a row for an open cafe with store number 600000 + `cafe_id`."""
    return {
        "cafe_dw_id": cafe_id,
        "cafe_nbr": 600000 + cafe_id,
        "cafe_status": "Open",
        **columns,
    }


def crm(object_type: str, record_id: str, **columns: Any) -> dict[str, Any]:
    return {
        "id": record_id,
        "object_type": object_type,
        "last_modified_date": NOON,
        **columns,
    }


def change(seq: int, kind: str, **columns: Any) -> dict[str, Any]:
    return {"change_seq": seq, "kind": kind, "changed_dttm": NOON, **columns}


def merge(
    request_id: str, old_member_id: int, new_member_id: int, **columns: Any
) -> dict[str, Any]:
    """Build a new request to merge `member(old_member_id)` into `member(new_member_id)`."""
    return {
        "merge_seq": request_id,
        "old_catering_cust_nbr": 100 + old_member_id,
        "new_catering_cust_nbr": 100 + new_member_id,
        "status": "NEW",
        "insert_dttm": NOON,
        "update_dttm": NOON,
        "version": 0,
        **columns,
    }


def make_sync_error(
    error_id: int, entity: str, key: str | None, **columns: Any
) -> dict[str, Any]:
    defaults = {"origin": "SF", "error_type": "RECOVERABLE", "stored_dttm": NOON}
    return {
        "error_id": error_id,
        "entity": entity,
        "record_key": key,
        **defaults,
        **columns,
    }


@cache
def _get_arrow_schema(table: Table) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(table.schema))


def add_rows(folder: Path | str, **rows_by_table: Rows) -> None:
    """Append the rows to each named source table as one new Parquet file."""
    for name, rows in rows_by_table.items():
        table = SOURCE_TABLES[name]
        table_dir = Path(folder) / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        data = pa.Table.from_pylist(list(rows), _get_arrow_schema(table))
        pq.write_table(data, table_dir / f"{uuid4().hex}.parquet")


def write_tables(folder: Path, **rows_by_table: Rows) -> str:
    """Write all source tables. Unspecified tables are empty, except for a default lookup table."""
    add_rows(
        folder,
        **{name: [] for name in SOURCE_TABLES}
        | {"lookup": LOOKUP_ROWS}
        | rows_by_table,
    )
    return str(folder)


def connect(folder: str, relation_type: str = "VIEW") -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view or table for each source table in `folder`."""
    connection = duckdb.connect()
    for table in SOURCE_TABLES.values():
        path = Path(folder) / f"{table.name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE {relation_type} {table.name} AS FROM '{files}'")
    return connection


def run_sql(folder: str, sql: str) -> duckdb.DuckDBPyRelation:
    return connect(folder).sql(sql)


def to_multiset(rows: Iterable[Sequence[Any]]) -> Counter:
    """Return rows as a multiset, with lists as tuples and floats at nine significant digits."""

    def normalize(value: Any) -> Any:
        if isinstance(value, float):
            return f"{value:.9g}"
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize, row)) for row in rows)


def values(df: DataFrame, *columns: str) -> list[Any]:
    """Collect the SQL expressions in `columns` as sorted tuples, or as scalars for one column."""
    rows = df.selectExpr(*columns).collect()
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def get_formatted_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def force_large_table_paths(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force the large-table code paths and treat keys with only a few rows as hot keys."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 6)
    monkeypatch.setattr(skew, "HOT_TASK_SHARE", 0)
    monkeypatch.setattr(skew, "_findings", {})
    monkeypatch.setattr(skew, "PROBE_SHARE", 1.0)
    monkeypatch.setattr(skew, "PROBE_FROM_BYTES", 0)
    monkeypatch.setattr(skew, "spark_broadcasts", lambda df: False)
    monkeypatch.setattr(sizes, "LARGE_FROM_BYTES", 0)
    monkeypatch.setattr(sizes, "NARROW_FROM_RATIO", 0)


@contextmanager
def stopped_before_publishing(
    error: type[Exception] = InterruptedError,
) -> Iterator[None]:
    """Let the enclosed job finish its writes, then fail it at the commit and expect `error`."""
    injected_error = InterruptedError("stopped by the test")
    with patch.object(
        SharedPath, "create_text", side_effect=injected_error
    ), pytest.raises(error):
        yield
