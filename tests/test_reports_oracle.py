"""Report jobs agree with their reference SQL over the sample tables."""

from __future__ import annotations

import pytest

from tendero.plans import reports as R
from tests.oracle import assert_same

CASES = [
    (R.sales_summary, R.SALES_SUMMARY_SQL),
    (R.sales_in_month, R.SALES_IN_MONTH_SQL),
    (R.sales_on_day, R.SALES_ON_DAY_SQL),
    (R.payment_mix, R.PAYMENT_MIX_SQL),
    (R.top_products_by_qty, R.TOP_PRODUCTS_BY_QTY_SQL),
    (R.top_seller_share, R.TOP_SELLER_SHARE_SQL),
    (R.top_products_by_revenue, R.TOP_PRODUCTS_BY_REVENUE_SQL),
    (R.dashboard_cards, R.DASHBOARD_CARDS_SQL),
    (R.employee_day_summary, R.EMPLOYEE_DAY_SUMMARY_SQL),
    (R.recent_sales_per_employee, R.RECENT_SALES_PER_EMPLOYEE_SQL),
    (R.sales_ledger, R.SALES_LEDGER_SQL),
    (R.movement_ledger, R.MOVEMENT_LEDGER_SQL),
    (R.monthly_payment_mix, R.MONTHLY_PAYMENT_MIX_SQL),
    (R.monthly_top_products, R.MONTHLY_TOP_PRODUCTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    import os

    from tests.conftest import data_root

    root = os.path.join(data_root(), folder)
    assert_same(job(spark, root), root, sql)
