"""Runnable jobs: one function of ``(spark, root)`` per query, reading the tables under ``root``.

Each returns a lazy DataFrame; nothing runs until the caller writes or collects it. Parameters
that a report takes (as-of date, strict currency, fill rule, ...) keep their defaults here; call
the operator functions directly to choose others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradebook.config import DEFAULT_AS_OF, ReportConfig
from tradebook.operators import allocation, deals, documents, lines, performance, rollups
from tradebook.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def job_status_labels(spark: SparkSession, root: str) -> DataFrame:
    return deals.job_status_labels(_t(spark, root))


def jobs_by_code_number(spark: SparkSession, root: str) -> DataFrame:
    return deals.jobs_by_code_number(_t(spark, root))


def line_stages(spark: SparkSession, root: str) -> DataFrame:
    return lines.line_stages(_t(spark, root))


def line_tonnes(spark: SparkSession, root: str) -> DataFrame:
    return lines.line_tonnes(_t(spark, root))


def open_nominations(spark: SparkSession, root: str) -> DataFrame:
    return lines.open_nominations(_t(spark, root))


def best_known_line_values(spark: SparkSession, root: str) -> DataFrame:
    return lines.best_known_line_values(_t(spark, root))


def brokerage_terms(spark: SparkSession, root: str) -> DataFrame:
    return lines.brokerage_terms(_t(spark, root))


def brokerage_totals(spark: SparkSession, root: str) -> DataFrame:
    return lines.brokerage_totals(_t(spark, root))


def misc_cost_totals(spark: SparkSession, root: str) -> DataFrame:
    return lines.misc_cost_totals(_t(spark, root))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return lines.customer_segments(_t(spark, root), ReportConfig().in_house_group)


def job_trade_types(spark: SparkSession, root: str) -> DataFrame:
    return lines.job_trade_types(_t(spark, root))


def line_settlement_labels(spark: SparkSession, root: str) -> DataFrame:
    return lines.line_settlement_labels(_t(spark, root))


def signed_note_amounts(spark: SparkSession, root: str) -> DataFrame:
    return documents.signed_note_amounts(_t(spark, root))


def note_unit_prices(spark: SparkSession, root: str) -> DataFrame:
    return documents.note_unit_prices(_t(spark, root))


def document_amounts_usd(spark: SparkSession, root: str) -> DataFrame:
    return documents.document_amounts_usd(_t(spark, root))


def cash_dates(spark: SparkSession, root: str) -> DataFrame:
    return documents.cash_dates(_t(spark, root))


def due_dates(spark: SparkSession, root: str) -> DataFrame:
    return documents.due_dates(_t(spark, root))


def effective_delivery_dates(spark: SparkSession, root: str) -> DataFrame:
    return documents.effective_delivery_dates(_t(spark, root))


def overdue_days(spark: SparkSession, root: str) -> DataFrame:
    return documents.overdue_days(_t(spark, root), DEFAULT_AS_OF)


def paid_to_date(spark: SparkSession, root: str) -> DataFrame:
    return documents.paid_to_date(_t(spark, root))


def paid_without_date_audit(spark: SparkSession, root: str) -> DataFrame:
    return documents.paid_without_date_audit(_t(spark, root))


def document_version_audit(spark: SparkSession, root: str) -> DataFrame:
    return documents.document_version_audit(_t(spark, root))


def payee_names(spark: SparkSession, root: str) -> DataFrame:
    return documents.payee_names(_t(spark, root))


def collapsed_receivable_invoices(spark: SparkSession, root: str) -> DataFrame:
    return documents.collapsed_receivable_invoices(_t(spark, root))


def header_charge_allocation(spark: SparkSession, root: str) -> DataFrame:
    return allocation.header_charge_allocation(_t(spark, root))


def header_charge_conservation(spark: SparkSession, root: str) -> DataFrame:
    return allocation.header_charge_conservation(_t(spark, root))


def rebuilt_line_totals(spark: SparkSession, root: str) -> DataFrame:
    return allocation.rebuilt_line_totals(_t(spark, root))


def merged_payment_allocation(spark: SparkSession, root: str) -> DataFrame:
    return allocation.merged_payment_allocation(_t(spark, root))


def net_of_tax_payments(spark: SparkSession, root: str) -> DataFrame:
    return allocation.net_of_tax_payments(_t(spark, root))


def advances_applied(spark: SparkSession, root: str) -> DataFrame:
    return allocation.advances_applied(_t(spark, root))


def merged_receipt_dates(spark: SparkSession, root: str) -> DataFrame:
    return performance.merged_receipt_dates(_t(spark, root))


def customer_payment_performance(spark: SparkSession, root: str) -> DataFrame:
    return performance.customer_payment_performance(_t(spark, root))


def job_settlement_status(spark: SparkSession, root: str) -> DataFrame:
    return rollups.job_settlement_status(_t(spark, root))


def job_currency_lists(spark: SparkSession, root: str) -> DataFrame:
    return rollups.job_currency_lists(_t(spark, root))


def load_trading_tables(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.sources.checkpoints import work_folder
    from tradebook.sources.loading import load_trading_tables as load

    return load(spark, root, work_folder(spark, "load_trading_tables"))


def current_seller_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Merge the whole seller extract into a new stored current table and read it back."""
    from tradebook.schema import schema_of
    from tradebook.sources.checkpoints import work_folder
    from tradebook.sources.tables import read_table
    from tradebook.sources.upsert import CurrentTable

    current = CurrentTable(spark, work_folder(spark, "current_seller_invoices"), schema_of("seller_invoices"))
    current.merge(read_table(spark, root, "seller_invoices"))
    return current.read()


def customer_invoice_stream_merge(spark: SparkSession, root: str) -> DataFrame:
    """Stream the customer document rows into an upserted current table and read it back."""
    from tradebook.schema import schema_of
    from tradebook.sources.checkpoints import work_folder
    from tradebook.sources.tables import table_path
    from tradebook.sources.upsert import CurrentTable
    from tradebook.streaming.invoice_merge import run_document_merge

    run = work_folder(spark, "customer_invoice_stream_merge")
    current = CurrentTable(spark, f"{run}/current", schema_of("customer_invoices"))
    return run_document_merge(table_path(root, "customer_invoices"), current, f"{run}/checkpoint").read()


def seller_balance_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the seller document rows and keep the open balance owed to each seller current."""
    from tradebook.sources.checkpoints import work_folder
    from tradebook.sources.tables import table_path
    from tradebook.streaming.balances import open_balances, seller_balance_table
    from tradebook.streaming.invoice_merge import run_document_merge

    run = work_folder(spark, "seller_balance_stream")
    current = seller_balance_table(_t(spark, root), f"{run}/current")
    return open_balances(run_document_merge(table_path(root, "seller_invoices"), current, f"{run}/checkpoint"))


def payables_report(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import aging

    return aging.payables_report(_t(spark, root))


def payables_export(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import aging

    return aging.payables_export(_t(spark, root))


def receivables_report(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import aging

    t = _t(spark, root)
    return aging.receivables_report(t, facilities=aging.first_financing_facility(t))


def receivables_export(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import aging

    t = _t(spark, root)
    return aging.receivables_export(t, facilities=aging.first_financing_facility(t))


def booked_payable_items(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import aging

    return aging.booked_payable_items(_t(spark, root))


def invoiced_payable_items(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import aging

    return aging.invoiced_payable_items(_t(spark, root))


def booked_receivable_items(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import aging

    t = _t(spark, root)
    return aging.booked_receivable_items(t, facilities=aging.first_financing_facility(t))


def invoiced_receivable_items(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import aging

    t = _t(spark, root)
    return aging.invoiced_receivable_items(t, facilities=aging.first_financing_facility(t))


def management_by_job(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import management

    return management.management_by_job(_t(spark, root))


def management_by_fuel(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import management

    return management.management_by_fuel(_t(spark, root))


def management_detail(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import management

    return management.management_detail(_t(spark, root))


def management_base_lines(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import management

    return management.management_base_lines(_t(spark, root))


def customer_note_lines(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import management

    return management.note_lines(_t(spark, root), "customer")


def seller_note_lines(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import management

    return management.note_lines(_t(spark, root), "seller")


def seller_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import management

    return management.invoice_lines(_t(spark, root), "seller")


def customer_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import management

    return management.invoice_lines(_t(spark, root), "customer")


def seller_proforma_lines(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import management

    return management.proforma_lines(_t(spark, root), "seller")


def customer_proforma_lines(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import management

    return management.proforma_lines(_t(spark, root), "customer")


def job_and_fuel_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import management

    return management.job_and_fuel_reconciliation(_t(spark, root))


def purchase_ledger(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import ledgers, legacy

    t = _t(spark, root)
    return ledgers.purchase_ledger(t, legacy=legacy.legacy_ledger(t, "seller"))


def sales_ledger(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import ledgers, legacy

    t = _t(spark, root)
    return ledgers.sales_ledger(t, legacy=legacy.legacy_ledger(t, "customer"))


def purchase_export(spark: SparkSession, root: str) -> DataFrame:
    """Store the export purchase ledger as a new snapshot in ledger order and read it back."""
    from tradebook.plans import ledgers, legacy
    from tradebook.sources.checkpoints import work_folder
    from tradebook.sources.snapshots import snapshot_sorted

    t = _t(spark, root)
    rows = ledgers.purchase_export_rows(t, legacy=legacy.legacy_ledger(t, "seller"))
    stored = snapshot_sorted(rows, work_folder(spark, "purchase_export"), ledgers.ledger_order(rows))
    return stored.orderBy("position")


def sales_export(spark: SparkSession, root: str) -> DataFrame:
    """Load the export sales ledger into a declared-schema snapshot in ledger order, read it back
    in that order and hide the sort keys."""
    from tradebook.plans import ledgers, legacy
    from tradebook.sources.checkpoints import work_folder
    from tradebook.sources.snapshots import snapshot_sorted

    t = _t(spark, root)
    rows = ledgers.sales_export_rows(t, legacy=legacy.legacy_ledger(t, "customer"))
    stored = snapshot_sorted(
        rows, work_folder(spark, "sales_export"), ledgers.ledger_order(rows), schema=ledgers.ledger_schema("customer")
    )
    return stored.orderBy("position").drop(*ledgers.SORT_KEYS)


def report_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh all eleven reports at the default as-of date into a new run folder."""
    from tradebook.plans.refresh import refresh_reports
    from tradebook.sources.checkpoints import work_folder

    return refresh_reports(spark, root, work_folder(spark, "report_refresh"), ReportConfig())


def sorted_report_snapshot(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans.refresh import sorted_job_register
    from tradebook.sources.checkpoints import work_folder

    return sorted_job_register(_t(spark, root), work_folder(spark, "sorted_report_snapshot"))


def growing_job_register(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans.refresh import growing_job_register as build
    from tradebook.sources.checkpoints import work_folder

    return build(_t(spark, root), work_folder(spark, "growing_job_register"))


def open_exposure(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans.positions import open_exposure as build

    return build(_t(spark, root))


def open_position_by_counterparty(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans.positions import open_position_by_counterparty as build

    return build(_t(spark, root))


def line_values(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import management

    return management.line_values(_t(spark, root))


def job_unit_economics(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import management

    return management.job_unit_economics(_t(spark, root))


def counter_side_figures(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import ledgers

    return ledgers.counter_side_figures(_t(spark, root))


def aging_buckets(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans.positions import aging_buckets as build

    return build(_t(spark, root))


def first_financing_facility(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import aging

    return aging.first_financing_facility(_t(spark, root))


def legacy_conformed(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import legacy

    return legacy.legacy_conformed(_t(spark, root))


def legacy_party_links(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import legacy

    return legacy.legacy_party_links(_t(spark, root))


def cash_flow_calendar(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import monitoring

    return monitoring.cash_flow_calendar(_t(spark, root))


def delivery_billing_match(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import monitoring

    return monitoring.delivery_billing_match(_t(spark, root))


def open_balance_history(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import monitoring

    return monitoring.open_balance_history(_t(spark, root))


def job_result_refresh(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import results
    from tradebook.sources.checkpoints import work_folder

    return results.job_result_refresh(_t(spark, root), work_folder(spark, "job_results"))


def trading_result_cube(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import results

    return results.trading_result_cube(_t(spark, root))


def exchange_gains(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import exposure

    return exposure.exchange_gains(_t(spark, root))


def peak_customer_exposure(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import exposure

    return exposure.peak_customer_exposure(_t(spark, root))


def purchase_price_benchmark(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import exposure

    return exposure.purchase_price_benchmark(_t(spark, root))


def legacy_name_suggestions(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import legacy

    return legacy.legacy_name_suggestions(_t(spark, root))


def payment_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Store the payment delays of every customer and month as summaries, and answer whole years from them."""
    from pyspark.sql.types import StructType

    from tradebook.sources.checkpoints import work_folder
    from tradebook.sources.snapshots import snapshot_reload

    monthly = performance.monthly_payment_delays(_t(spark, root))
    schema = StructType.fromDDL(performance.MONTHLY_DELAYS)
    return performance.yearly_payment_delays(snapshot_reload(monthly, work_folder(spark, "payment_delays"), schema))


def aging_history(spark: SparkSession, root: str) -> DataFrame:
    from tradebook.plans import history

    return history.aging_history(_t(spark, root))
