"""The everyday run over all stored tables: results, failed key tests, stops and what stays untouched."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest
from fixtures import edge_feeds, ts

from cartwright.operators.facts import build_order_fact, build_order_fact_booked, build_order_line_fact
from cartwright.operators.quality import FailedChecksError
from cartwright.operators.reporting import daily_revenue, shifted_totals
from cartwright.plans import daily_run, incremental, pipeline
from cartwright.sources.feeds import landed_before, read_feeds
from cartwright.sources.schemas import CORE_FEEDS, FEED_SCHEMAS
from cartwright.sources.warehouse import Warehouse

T0, RUN = "2026-01-01 00:00:00", "2026-09-01 00:00:00"
pytestmark = pytest.mark.filterwarnings("ignore::cartwright.plans.daily_run.RevenueGapWarning")


def _rows(df):
    return sorted(df.drop("priced_orders").collect(), key=str)


def _tables(warehouse):
    return {name: _rows(warehouse.read(name)) for name in daily_run.KEYS}


def _differences(old, new, key):
    old = {r[key]: r for r in old}
    return len(new), sum(r[key] not in old for r in new), sum(r[key] in old and old[r[key]] != r for r in new)


def test_run_equals_the_refresh_of_each_table(spark, data_dir, tmp_path):
    feeds = read_feeds(spark, str(data_dir / "odd"), CORE_FEEDS)
    earlier, warehouse = landed_before(feeds, T0), Warehouse(spark, str(tmp_path / "tables"))
    daily_run.incremental_run(warehouse, earlier, T0, parts=4)
    before = _tables(warehouse)
    facts = {"order_fact": build_order_fact(earlier, T0), "order_fact_booked": build_order_fact_booked(earlier, T0), "order_line_fact": build_order_line_fact(earlier, T0)}
    assert {name: _rows(fact) for name, fact in facts.items()} == {name: before[name] for name in facts}

    changes = {r.table_name: tuple(r)[1:] for r in daily_run.incremental_run(warehouse, feeds, RUN).collect()}
    after = _tables(warehouse)
    seen = incremental.latest_loaded_at(earlier, incremental.LANDING_FEEDS)
    lines = facts["order_line_fact"]
    expected = {
        "order_fact": incremental.refresh_by_load_time(facts["order_fact"], feeds, RUN),
        "order_fact_booked": incremental.refresh_changed_orders(facts["order_fact_booked"], feeds, seen, RUN, include_since=False),
        "order_line_fact": lines.union(incremental.append_new_lines(lines, feeds["order_lines"], RUN)),
    }
    for report, fact in daily_run.REPORTS.items():
        expected[report] = daily_revenue(expected[fact])
    assert {name: _rows(table) for name, table in expected.items()} == {name: after[name] for name in expected}
    assert changes == {name: _differences(before[name], after[name], key) for name, key in daily_run.KEYS.items()}

    again = daily_run.incremental_run(warehouse, feeds, RUN).collect()
    assert [(r.rows_added, r.rows_changed) for r in again] == [(0, 0)] * 7
    assert _tables(warehouse) == after


def _with(spark, feeds, **rows):
    return feeds | {f: feeds[f].union(spark.createDataFrame(new, FEED_SCHEMAS[f])) for f, new in rows.items()}


def test_a_failed_key_test_or_a_stop_changes_no_table(spark, tmp_path, monkeypatch):
    # The last row lands alone, since the next run reads all rows of that time again.
    feeds = _with(spark, edge_feeds(spark), order_lines=[("L49", "O4", "P1", 1, 100, "pending", ts(3, 1, 12))])
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    daily_run.incremental_run(warehouse, feeds, "2025-03-02 00:00:00", parts=8)
    late = datetime(2025, 4, 1)
    more = _with(spark, feeds, order_lines=[("L50", "O4", "P1", 1, 100, "pending", late)], merchants=[("M1", "Omega", "B2B", "STD", ts(1, 1), late)])
    run = lambda: daily_run.incremental_run(Warehouse(spark, warehouse.root), more, "2025-04-02 00:00:00")
    tables, folders = _tables(warehouse), {name: warehouse.parts(name) for name in daily_run.KEYS}

    build = daily_run.order_line_fact
    for bad, test in ((lambda df: df.union(df), "unique"), (lambda df: df.withColumn("line_item_id", daily_run.F.lit(None).cast("string")), "not_null")):
        monkeypatch.setattr(daily_run, "order_line_fact", lambda *args, bad=bad: bad(build(*args)))
        with pytest.raises(FailedChecksError, match=f"{test}_order_line_fact_line_item_id"):
            run()
        assert _tables(Warehouse(spark, warehouse.root)) == tables
    monkeypatch.setattr(daily_run, "order_line_fact", build)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            run()
    assert {name: Warehouse(spark, warehouse.root).parts(name) for name in daily_run.KEYS} == folders

    changes = {r.table_name: (r.rows_added, r.rows_changed) for r in run().collect()}
    assert changes["order_line_fact"] == (1, 0) and changes["lkp_merchants"] == (0, 1)
    # Orders of merchant M1 and order O4 changed; parts without them keep their files.
    now = Warehouse(spark, warehouse.root).parts("order_fact_booked")
    stored = {part: {r.order_id for r in warehouse.read("order_fact_booked", [part]).collect()} for part in folders["order_fact_booked"]}
    kept = {part for part in stored if now[part] == folders["order_fact_booked"][part]}
    assert kept == {part for part, ids in stored.items() if not ids & {"O1", "O2", "O4", "O6", "O8"}} != set()


def test_a_users_query_reads_stored_tables_and_staging_views(spark, tmp_path):
    feeds, warehouse = edge_feeds(spark), Warehouse(spark, str(tmp_path / "tables"))
    daily_run.update_tables(warehouse, feeds, RUN, parts=2)
    query = """
        SELECT m.tier, count(DISTINCT f.order_id) AS orders, sum(l.line_revenue) AS revenue, max(r.orders) AS most, count(s.order_id) AS sent
        FROM order_fact_booked f JOIN lkp_merchants m USING (merchant_id) JOIN order_line_fact l USING (order_id)
        JOIN daily_revenue_booked r ON r.order_date = date(f.ordered_at) LEFT JOIN stg_orders s ON s.order_id = f.order_id AND s.order_status = 'pending'
        WHERE f.is_test IS NOT TRUE GROUP BY m.tier ORDER BY m.tier"""
    rows = [(r.tier, r.orders, float(r.revenue), r.most, r.sent) for r in pipeline.adhoc_sql(warehouse, feeds, query).collect()]
    assert rows == [("ENT", 3, 32.99, 2, 1), ("STD", 3, 91.5, 2, 1)]


def test_report_follows_moved_resent_and_flagged_orders(spark, tmp_path):
    feeds = edge_feeds(spark)
    orders = [
        ("O1", "M1", "C1", "shipped", None, ts(6, 6), None, datetime(2025, 4, 1)),  # moved to another day
        ("O2", "M1", "C2", "shipped", "True", ts(1, 1, 12), None, datetime(2025, 4, 1)),  # turned out to be a test
        ("O6", "M1", "C6", "shipped", "false", ts(1, 2, 20), None, datetime(2025, 4, 1)),  # a real one after all
        ("O9", "M1", "C9", "pending", None, None, None, datetime(2025, 4, 1)),  # has no order time
    ]
    lines = [("L09", "O7", "P1", 2, None, "fulfilled", datetime(2025, 4, 1)), ("L10", "O8", "P1", 6, None, "fulfilled", datetime(2025, 4, 1))]
    old, new = (build_order_fact_booked(f, RUN) for f in (feeds, _with(spark, feeds, shop_orders=orders, order_lines=lines)))
    report = shifted_totals(None, None, old)
    assert _rows(report) == _rows(daily_revenue(old))
    assert _rows(shifted_totals(report, old, new)) == _rows(daily_revenue(new))


def test_later_sessions_find_one_current_table_by_name(spark, tmp_path):
    warehouse, database = Warehouse(spark, str(tmp_path / "tables")), f"shop_{uuid.uuid4().hex}"
    for count in (3, 5):
        warehouse.replace({"numbers": spark.range(count), "others": spark.range(1)})
        assert warehouse.publish(database) == ["numbers", "others"]
        assert spark.newSession().table(f"{database}.numbers").count() == count
    assert Warehouse(spark, warehouse.root).read("numbers").count() == 5
    warehouse.replace({"numbers": spark.range(0)})
    warehouse.publish(database)
    assert spark.newSession().table(f"{database}.numbers").columns == ["id"]
    spark.sql(f"DROP DATABASE {database} CASCADE")
