"""Every job that has a reference statement in SQL returns the same rows as DuckDB does."""

import os

import pytest

from tests.compare import assert_same_rows
from tradebook import jobs
from tradebook.reference_sql import available, reference_sql

# Keys of each job's rows, used to line rows up before comparing values.
KEYS = {
    "best_known_line_values": ["line_id"],
    "brokerage_terms": ["brokerage_id", "side"],
    "brokerage_totals": ["brokerage_id"],
    "collapsed_receivable_invoices": ["invoice_key"],
    "customer_payment_performance": ["customer_id"],
    "customer_segments": ["customer_id"],
    "header_charge_conservation": ["side", "job_id", "merge_code"],
    "job_currency_lists": ["job_id"],
    "job_settlement_status": ["job_id", "side"],
    "job_status_labels": ["job_id"],
    "job_trade_types": ["job_id"],
    "jobs_by_code_number": ["job_id"],
    "line_settlement_labels": ["line_id", "side", "id"],
    "line_stages": ["line_id"],
    "line_tonnes": ["line_id"],
    "merged_receipt_dates": ["id"],
    "misc_cost_totals": ["job_id", "side"],
    "open_nominations": ["nomination_id"],
    "payee_names": ["id"],
    "counter_side_figures": ["side", "line_id", "id"],
    "sorted_report_snapshot": ["position"],
    "seller_proforma_lines": ["proforma_id"],
    "customer_proforma_lines": ["proforma_id"],
    "load_trading_tables": ["table_name"],
    "current_seller_invoices": ["id"],
    "customer_invoice_stream_merge": ["id"],
    "cash_flow_calendar": ["currency_code", "week_start"],
    "delivery_billing_match": ["line_id"],
    "legacy_party_links": ["kind", "name"],
    "open_balance_history": ["side", "month_end"],
    "seller_balance_stream": ["seller_id"],
    "aging_history": ["as_of", "side", "party_id"],
    "trading_result_cube": ["level", "month", "trader_id", "port_id"],
    "job_result_refresh": ["job_id"],
    "peak_customer_exposure": ["customer_id"],
    "purchase_price_benchmark": ["nomination_id"],
    "legacy_name_suggestions": ["kind", "name", "entity_id"],
}


def _roots(data_dir):
    roots = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        roots.append(odd)
    return roots


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_dir, name):
    for root in _roots(data_dir):
        df = getattr(jobs, name)(spark, root)
        assert_same_rows(df, root, reference_sql(name), KEYS.get(name, ["side", "id"]))
