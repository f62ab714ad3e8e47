"""Tests for cafe job output and the no-sales report message."""

from datetime import timedelta
from decimal import Decimal
from xml.etree import ElementTree
from salesops.queries.defaults import RECIPIENTS, TODAY
from salesops.queries.no_sales import no_sales_report_message
from salesops.sources.tables import SYNC_ERRORS
from tests.support import DAY, cafe, crm, values

YESTERDAY = TODAY - timedelta(days=1)
REPORT_HEADERS = ["Cafe Number", "Average # of Daily Sales", "Open Date"]


def parse_table_cells(body_html):
    return [
        [cell.text or "" for cell in row] for row in ElementTree.fromstring(body_html)
    ]


def test_no_sales_message_renders_exact_values_in_order(spark, store_of):
    markup = '<b>Tom &amp; "Jo\'s"</b> 100%s'
    records = [
        crm("CAFE", "sold", open_date=DAY),
        crm("SALE", "S1", parent_id="sold", close_date=YESTERDAY),
        crm("CAFE", "closing", open_date=DAY, close_date=TODAY + timedelta(days=9)),
        crm(
            "CAFE",
            "new",
            name="New",
            open_date=TODAY,
            average_num_orders_ytd=Decimal(0),
        ),
        crm(
            "CAFE",
            "busy",
            name=markup,
            open_date=DAY,
            average_num_orders_ytd=Decimal("1234.5"),
        ),
        crm("CAFE", "blank", open_date=DAY),
    ]
    (message,) = no_sales_report_message(
        spark, store_of(crm=records).source.folder
    ).collect()
    assert message[:3] == ("Cafes Without Sales for 5/1/2025", list(RECIPIENTS), 3)
    assert parse_table_cells(message.body_html) == [
        REPORT_HEADERS,
        ["", "", "2025-04-20"],
        [markup, "1234.50", "2025-04-20"],
        ["New", "0.00", "2025-05-01"],
    ]
