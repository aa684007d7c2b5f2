"""Snapshot reports and audits against their reference SQL, on clean and odd tables."""

import pytest
from sqlcheck import duck, same

from unitflow import jobs
from unitflow.operators import audit, network
from unitflow.plans import snapshot
from unitflow.sources import ingest

CASES = [
    ("available_quantity", snapshot.AVAILABLE_QUANTITY_SQL),
    ("unit_count", snapshot.UNIT_COUNT_SQL),
    ("total_stock", snapshot.TOTAL_STOCK_SQL),
    ("work_order_cost", snapshot.WORK_ORDER_COST_SQL),
    ("production_cost", snapshot.PRODUCTION_COST_SQL),
    ("markup_units", snapshot.MARKUP_UNITS_SQL),
    ("serial_labels", snapshot.SERIAL_LABELS_SQL),
    ("customer_revenue", snapshot.CUSTOMER_REVENUE_SQL),
    ("product_margin", snapshot.PRODUCT_MARGIN_SQL),
    ("arrival_lag_by_day", snapshot.ARRIVAL_LAG_BY_DAY_SQL),
    ("hot_key_load", snapshot.HOT_KEY_LOAD_SQL),
    ("serial_consistency", audit.SERIAL_CONSISTENCY_SQL),
    ("sale_total_reconciliation", audit.SALE_TOTAL_RECONCILIATION_SQL),
    ("stock_reconciliation", audit.STOCK_RECONCILIATION_SQL),
    ("stock_precheck", audit.STOCK_PRECHECK_SQL),
    ("stock_upsert", audit.STOCK_UPSERT_SQL),
    ("mark_units_sold", audit.MARK_UNITS_SOLD_SQL),
    ("ingest_commands", ingest.INGEST_COMMANDS_SQL),
    ("key_audit", audit.KEY_AUDIT_SQL),
    ("foreign_key_audit", audit.FOREIGN_KEY_AUDIT_SQL),
    ("typed_load_audit", audit.TYPED_LOAD_AUDIT_SQL),
    ("network_reachability", network.NETWORK_REACHABILITY_SQL),
    ("supply_chain", network.SUPPLY_CHAIN_SQL),
    ("schema_evolution_read", ingest.SCHEMA_EVOLUTION_READ_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_dir, data, name, sql):
    base = f"{data_dir}/{data}"
    ok, got, want = same(getattr(jobs, name)(spark, base), duck(base), sql)
    assert len(got) == len(want)
    assert ok, [r for r in got if r not in want][:5]


def test_sorted_availability_order(spark, data_dir):
    base = f"{data_dir}/odd"
    ok, got, want = same(jobs.sorted_availability(spark, base), duck(base), snapshot.SORTED_AVAILABILITY_SQL,
                         ordered=True)
    assert ok
