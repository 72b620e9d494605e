"""Reports over one made-up deal, whose figures are worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tradebook import jobs
from tradebook.operators.deals import line_deals
from tradebook.operators.lines import brokerage_totals, line_deliveries
from tradebook.plans import aging, ledgers, legacy, management, positions
from tradebook.schema import DDL, SIDE_DDL, schema_of
from tradebook.sources.loading import kept_rows, load_trading_tables
from tradebook.sources.tables import Tables

DAY = dt.datetime(2024, 5, 1)


def _line(line_id, **more):
    flags = {"is_lost": False, "is_booked": True, "is_nominated": True, "is_delivered": False, "is_cancelled": False}
    return {"line_id": line_id, "job_id": 1, "seller_id": 20, "fuel_id": 30, "unit": 0, "trade_type": 0, **flags, **more}


def _invoice(id_, number, total, **more):
    money = {"rate": 1.0, "qty": 100.0, "subtotal": total, "total": total, "balance": total, "paid": 0.0}
    return {"id": id_, "job_id": 1, "line_id": 100, "line_seller_id": 200, "currency_id": 1, "number": number, "type": 0,
            "status": 20, "settlement_type": 0, "approved_at": DAY, "created_at": DAY, "modified_at": DAY, **money, **more}


#: Line 100 is delivered twice and invoiced once by its seller, who made two offers, and twice to the customer, with two
#: advances; 101 is an open booking, 102 a lost one, 103 invoiced twice by its seller.
TABLES = {
    "registry": [
        {"entity_id": 1, "kind": "currency", "code": "USD", "name": "US dollar"},
        {"entity_id": 2, "kind": "currency", "code": "AED", "name": "Dirham"},
        {"entity_id": 5, "kind": "country", "name": "Land"}, {"entity_id": 6, "kind": "port", "name": "Port", "country_id": 5},
        {"entity_id": 7, "kind": "vessel", "name": "Ship"}, {"entity_id": 8, "kind": "trader", "name": "Trader", "code": "T"},
        {"entity_id": 9, "kind": "customer_group", "name": "Group"}, {"entity_id": 10, "kind": "customer", "name": "Customer", "group_id": 9},
        {"entity_id": 19, "kind": "seller_group", "name": "Sellers"}, {"entity_id": 20, "kind": "seller", "name": "Seller", "group_id": 19},
        {"entity_id": 29, "kind": "grade_group", "code": "FO"}, {"entity_id": 30, "kind": "fuel", "code": "VLSFO", "name": "VLSFO", "group_id": 29},
    ],
    "jobs": [{"job_id": 1, "code": "G100", "status": 900, "customer_id": 10, "vessel_id": 7, "port_id": 6, "trader_id": 8, "delivery_start_at": DAY, "created_at": DAY}],
    "fuel_lines": [_line(100, is_delivered=True), _line(101), _line(102, is_lost=True), _line(103)],
    "line_sellers": [{"line_seller_id": i + 100, "job_id": 1, "line_id": i, "seller_id": 20, "currency_id": 1, "rate": 1.0} for i in range(100, 104)]
    + [{"line_seller_id": 199, "job_id": 1, "line_id": 100, "seller_id": 20, "currency_id": 2, "rate": 0.27}],
    "margins": [
        {"margin_id": i + 200, "job_id": 1, "line_seller_id": i + 100, "currency_id": 1, "rate": 1.0, "buy_price": 5.0, "buy_price_usd": 5.0, "sell_price": 6.0, "sell_price_usd": 6.0, "margin": 1.0}
        for i in range(100, 104)
    ],
    "nominations": [
        {"nomination_id": i + 300, "job_id": 1, "line_seller_id": i + 100, "qty_min": 90.0, "qty_max": 100.0, "customer_credit_days": 30, "booked_at": DAY, "nominated_at": DAY, "is_booked": True, "is_nominated": True}
        for i in range(100, 104)
    ],
    "deliveries": [{"delivery_id": 1, "line_id": 100, "delivered_at": DAY + dt.timedelta(1), "qty": 60.0, "unit": 0}, {"delivery_id": 2, "line_id": 100, "delivered_at": DAY, "qty": 40_000.0, "unit": 1}],
    "seller_invoices": [_invoice(1000, "S1", 500.0, seller_id=20, price=5.0, vat=7.0), _invoice(1001, "S2", 300.0, seller_id=20, line_id=103, line_seller_id=203), _invoice(1002, "S3", 40.0, seller_id=20, line_id=103, line_seller_id=203)],
    "customer_invoices": [_invoice(2000, "C1", 600.0, margin_id=300, price=6.0), _invoice(2001, "C2", 150.0, margin_id=300, price=3.0, qty=50.0)],
    "proformas": [
        {"proforma_id": i, "side": "seller", "job_id": 1, "line_id": 100, "line_seller_id": 200, "number": f"P{i}", "subtotal": paid, "total": paid, "balance": 0.0, "paid": paid}
        for i, paid in ((1, 25.0), (2, 10.0))
    ],
    "brokerage": [{"brokerage_id": i, "job_id": 1, "line_id": 100, "seller_fee": 10.0 * i, "seller_rate": 1.0, "seller_basis": 1} for i in (1, 2)],
    "facilities": [{"facility_id": 1, "name": "First"}, {"facility_id": 2, "name": "Second"}, {"facility_id": 3, "name": "Gone", "is_deleted": True}],
    "credit_reviews": [
        {"review_id": 1, "customer_id": 10, "facility_id": 2, "created_at": DAY, "is_deleted": True},
        {"review_id": 3, "customer_id": 10, "facility_id": 2, "created_at": DAY},
        {"review_id": 2, "customer_id": 10, "facility_id": 1, "created_at": DAY},
        {"review_id": 4, "customer_id": 11, "facility_id": 3, "created_at": DAY},
    ],
    "legacy_purchases": [
        {"legacy_id": 1, "source": "Old", "job_code": "H12", "seller": "Seller", "qty_max": 5.5, "date_paid": "2014-04-04 10:00:00", "payment_terms": "30", "misc_amount_1": 2.0, "misc_amount_2": 1.0, "misc_amount_3": 0.0, "misc_amount_4": 0.0, "misc_amount_5": 0.0},
        {"legacy_id": 2, "source": "Old", "date_paid": "see mail", "payment_terms": "30 days"},
    ],
    "legacy_sales": [{"legacy_id": 3, "source": "Old", "customer": "Customer", "stem_at": DAY}],
}


@pytest.fixture(scope="module")
def deal(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("deal"))
    for name in DDL | SIDE_DDL:
        schema = schema_of(name)
        rows = [tuple({"is_deleted": False, **row}.get(field) for field in schema.fieldNames()) for row in TABLES.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return Tables(spark, root)


def test_deliveries_of_a_line_add_up(deal):
    row = line_deliveries(deal).collect()
    assert [(r.line_id, r.bdn_qty, r.bdn_unit, r.delivered_at) for r in row] == [(100, 100.0, 0, DAY)]


def test_ledgers_have_one_row_per_line_and_document(deal):
    sales = [r.invoice_number for r in ledgers.sales_ledger(deal).collect()]
    assert sales.count("C1") == sales.count("C2") == 1 and len(sales) == 4
    purchases = {r.invoice_number: r for r in ledgers.purchase_ledger(deal).where("invoice_number IS NOT NULL").collect()}
    assert sorted(purchases) == ["S1", "S2", "S3"]
    assert (purchases["S1"].amount_paid, purchases["S1"].seller_brokerage, purchases["S1"].customer_invoice_subtotal) == (35.0, 20.0, 750.0)


def test_ledger_documents_do_not_repeat(deal):
    for ledger in (ledgers.sales_ledger, ledgers.purchase_ledger):
        rows = ledger(deal).where("invoice_number IS NOT NULL")
        assert rows.count() == rows.select("invoice_number").distinct().count()


def test_management_counts_each_invoice_once(deal):
    rows = [r for r in management.management_base_lines(deal).collect() if r.line_id == 100]
    assert [(r.customer_invoice_amount, r.seller_invoice_amount, r.amount_paid) for r in rows] == [(750.0, 500.0, 35.0)]
    assert (rows[0].customer_invoice_number, rows[0].selling_price, rows[0].buying_currency) == ("C1, C2", 5.0, "USD")
    job = management.management_by_job(deal).collect()[0]
    # Lines 101 and 103 are open: 100 tonnes each, bought at 5 and sold at 6.
    assert (job.customer_invoice_amount, job.seller_invoice_amount, job.amount_paid) == (1950.0, 1500.0, 35.0)


def test_only_open_uninvoiced_bookings_are_exposed(deal):
    got = {(r.side, r.nomination_id) for r in positions.open_exposure(deal).collect()}
    assert got == {("seller", 401), ("customer", 401), ("customer", 403)}
    assert aging.booked_payable_items(deal).count() == 1 and aging.booked_receivable_items(deal).count() == 2


def test_invoices_appear_once_in_the_aging_items(deal):
    payables = [r.seller_invoice_number for r in aging.invoiced_payable_items(deal).collect()]
    assert payables.count("S1") == payables.count("S2") == 1
    assert sorted(r.outstanding_amount for r in aging.invoiced_receivable_items(deal).collect()) == [150.0, 600.0]
    owed = {r.seller_invoice_number: (r.outstanding_amount, r.amount_paid_so_far) for r in aging.payables_report(deal).collect()}
    assert owed["S1"] == (500.0, 35.0) and owed["S2"] == (300.0, 0.0)


def test_the_deal_of_a_line_is_the_booked_offer(deal):
    got = {r.line_id: r.line_seller_id for r in line_deals(deal).collect()}
    assert got == {100: 200, 101: 201, 102: 202, 103: 203}


def test_facility_of_the_earliest_live_review(deal):
    got = {r.customer_id: r.financing_facility for r in aging.first_financing_facility(deal).collect()}
    assert got == {10: "First", 11: None}


def test_receivables_jobs_name_the_facility(spark, deal):
    for job in (jobs.receivables_report, jobs.receivables_export, jobs.booked_receivable_items, jobs.invoiced_receivable_items):
        assert {r.financing_facility for r in job(spark, deal.root).collect()} == {"First"}, job


def test_legacy_ledgers_take_the_live_layout(deal):
    full, bare, sale = sorted(legacy.legacy_conformed(deal).collect(), key=lambda r: (r.side == "customer", r.job_code is None))
    assert (full.seller_name, full.quantity_max, full.date_settled, full.payment_terms) == ("Seller", 5.5, dt.date(2014, 4, 4), 30)
    assert full.seller_grade_misc_cost == 3.0 and full.job_number == 12
    assert (bare.date_settled, bare.payment_terms, bare.seller_grade_misc_cost) == (None, None, None)
    assert (sale.customer_name, sale.stem_date, sale.side) == ("Customer", DAY.date(), "customer")


def test_ledger_jobs_list_legacy_rows_after_live_ones(spark, deal):
    for side, ledger, export, live, old in (
        ("seller", jobs.purchase_ledger, jobs.purchase_export, ledgers.purchase_ledger, [None, "H12"]),
        ("customer", jobs.sales_ledger, jobs.sales_export, ledgers.sales_ledger, [None]),
    ):
        n = live(deal).count()
        assert ledger(spark, deal.root).count() == n + len(old), side
        rows = [(r.data_source, r.job_code) for r in export(spark, deal.root).collect()]
        assert all(source != "Old" for source, _ in rows[:n]), side
        assert sorted(rows[n:], key=str) == sorted((("Old", code) for code in old), key=str), side


def test_invoice_lines_show_charges_and_advances(deal):
    got = {r.number: (r.vat, r.advance, r.paid) for r in management.invoice_lines(deal, "seller").collect()}
    assert got == {"S1": (7.0, 35.0, 35.0), "S2": (None, 0.0, 0.0), "S3": (None, 0.0, 0.0)}


def test_detail_report_dates_open_lines(deal):
    rows = {r.line_id: r for r in management.management_detail(deal).collect()}
    assert rows[101].due_date == DAY.date() + dt.timedelta(30) and rows[101].settled_date is None
    assert (rows[100].buying_currency, rows[100].selling_currency, rows[100].buying_price) == ("USD", "USD", 5.0)
    assert (rows[101].selling_price_local, rows[101].buying_price_local) == (6.0, 5.0)


def test_empty_tables_load(spark, deal, tmp_path):
    counts = {r.table_name: r.rows_read for r in load_trading_tables(spark, deal.root, str(tmp_path)).collect()}
    assert counts["misc_costs"] == 0 and counts["fuel_lines"] == 4
    kept = kept_rows(spark, str(tmp_path), "fuel_lines")
    assert kept.schema == schema_of("fuel_lines") and kept.count() == 4


def test_brokerage_follows_the_deals_of_each_side(spark, tmp_path):
    """Each row breaks one rule; the figures are worked out by hand."""
    tables = {
        "registry": [{"entity_id": 1, "kind": "currency", "code": "USD"}, {"entity_id": 2, "kind": "currency", "code": "AED"}],
        "fuel_lines": [_line(i) for i in (1, 2, 3)],
        "line_sellers": [
            {"line_seller_id": 11, "line_id": 1, "seller_id": 20, "currency_id": 2},
            {"line_seller_id": 12, "line_id": 1, "seller_id": 20, "currency_id": 1},
            {"line_seller_id": 13, "line_id": 1, "seller_id": 99, "currency_id": 1},
            {"line_seller_id": 21, "line_id": 2, "seller_id": 20, "currency_id": 1, "is_deleted": True},
            {"line_seller_id": 31, "line_id": 3, "seller_id": 20, "currency_id": 1},
        ],
        "margins": [
            {"margin_id": 1, "line_seller_id": 11, "currency_id": 1}, {"margin_id": 2, "line_seller_id": 12, "currency_id": 2, "is_deleted": True},
            {"margin_id": 3, "line_seller_id": 13, "currency_id": 2},
        ],
        "nominations": [
            {"nomination_id": 1, "line_seller_id": 11, "qty_max": 10.0}, {"nomination_id": 2, "line_seller_id": 12, "qty_max": 20.0},
            {"nomination_id": 3, "line_seller_id": 12, "qty_max": 70.0, "is_deleted": True}, {"nomination_id": 4, "line_seller_id": 13, "qty_max": 90.0},
        ],
        "brokerage": [
            # The seller's deal is in AED and the margin in USD; 20 is the most a live nomination of the seller has.
            {"brokerage_id": 1, "line_id": 1, "seller_fee": 3.6725, "seller_rate": 9.0, "seller_basis": 0, "customer_fee": 2.0, "customer_rate": 3.0, "customer_basis": 1},
            {"brokerage_id": 2, "line_id": 2, "seller_fee": 5.0, "seller_rate": 1.0},  # its only offer is deleted
            {"brokerage_id": 3, "line_id": 3, "seller_fee": 5.0, "seller_rate": 2.0, "customer_fee": 7.0, "customer_rate": 1.0},  # no margin
            {"brokerage_id": 4, "line_id": 3, "seller_fee": 5.0, "seller_rate": 2.0, "seller_basis": 0},  # no nomination
            {"brokerage_id": 5, "line_id": 3, "seller_fee": 5.0},  # no rate
        ],
    }
    for name, rows in tables.items():
        schema = schema_of(name)
        values = [tuple({"is_deleted": False, **row}.get(field) for field in schema.fieldNames()) for row in rows]
        spark.createDataFrame(values, schema).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    got = {r.brokerage_id: r.brokerage_usd for r in brokerage_totals(Tables(spark, str(tmp_path))).collect()}
    assert got == {1: pytest.approx(26.0), 2: 0.0, 3: 10.0, 4: 0.0, 5: 0.0}


def test_reports_show_what_was_known(spark, deal, tmp_path):
    """An invoice of 500 is paid on 1 June; in May it was still open."""
    for name in DDL | SIDE_DDL:
        rows = deal.raw(name)
        if name == "seller_invoices":
            paid = rows.where("id = 1000").withColumns({"modified_at": F.lit(dt.datetime(2024, 6, 1)), "balance": F.lit(0.0)})
            rows = rows.unionByName(paid.select(*rows.columns).to(rows.schema))
        rows.write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    for known, owed in ((dt.date(2024, 5, 31), 500.0), (dt.date(2024, 6, 1), 0.0), (None, 0.0)):
        t = Tables(spark, str(tmp_path), known)
        got = {r.seller_invoice_number: r.outstanding_amount for r in aging.payables_report(t).collect()}
        assert got["S1"] == owed
