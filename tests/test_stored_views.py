"""Summary views kept in the catalog over the stored fact."""

from __future__ import annotations

from torquebook.operators.views import VIEWS
from torquebook.plans.warehouse import store_summary_views
from torquebook.session import fresh_dir
from torquebook.sources.tables import read_sales


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_views_equal_the_reports_and_follow_the_fact(spark, sf0001):
    sales = read_sales(spark, sf0001)
    folder = fresh_dir(spark, "views-test")
    database = "views_" + folder.rsplit("-", 1)[-1]
    found = store_summary_views(spark, sales, database, folder).collect()
    assert sorted(r.view_name for r in found) == sorted(VIEWS)
    total = sales.selectExpr("count(*)", "sum(sale_price_usd)").first()
    assert all((r.transactions, r.revenue) == tuple(total) for r in found)
    for name, build in VIEWS.items():
        stored, built = spark.newSession().table(f"{database}.{name}"), build(sales)
        assert stored.dtypes == built.dtypes
        assert _rows(stored) == _rows(built)
    sales.limit(10).write.insertInto(f"{database}.ev_sales")
    again = store_summary_views(spark, sales, database, folder).collect()
    assert all(r.transactions == total[0] + 10 for r in again)
