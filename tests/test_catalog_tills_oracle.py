"""Catalog, session and receipt jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from tendero.plans import catalog as C
from tendero.plans import tills as P
from tests.oracle import assert_same

CASES = [
    (C.product_catalog, C.PRODUCT_CATALOG_SQL),
    (C.search_products, C.SEARCH_PRODUCTS_SQL),
    (C.filter_catalog, C.FILTER_CATALOG_SQL),
    (C.product_availability, C.PRODUCT_AVAILABILITY_SQL),
    (C.low_stock_products, C.LOW_STOCK_PRODUCTS_SQL),
    (C.next_expiring, C.NEXT_EXPIRING_SQL),
    (C.list_catalogs, C.LIST_CATALOGS_SQL),
    (C.list_users, C.LIST_USERS_SQL),
    (C.product_labels, C.PRODUCT_LABELS_SQL),
    (P.admit_requests, P.ADMIT_REQUESTS_SQL),
    (P.current_session, P.CURRENT_SESSION_SQL),
    (P.supersede_sessions, P.SUPERSEDE_SESSIONS_SQL),
    (P.open_sessions, P.OPEN_SESSIONS_SQL),
    (P.employee_dashboard, P.EMPLOYEE_DASHBOARD_SQL),
    (P.visible_sales, P.VISIBLE_SALES_SQL),
    (P.ticket_headers, P.TICKET_HEADERS_SQL),
    (P.ticket_line_amounts, P.TICKET_LINE_AMOUNTS_SQL),
    (P.ticket_documents, P.TICKET_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    import os

    from tests.conftest import data_root

    root = os.path.join(data_root(), folder)
    assert_same(job(spark, root), root, sql)
