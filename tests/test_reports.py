"""Report-level checks: plan shape, invariants, partition independence, snapshots, worked cases."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tradebook.config import ReportConfig
from tradebook.operators.allocation import merged_payment_allocation
from tradebook.operators.lines import line_deliveries
from tradebook.plans import aging, ledgers, management, positions, refresh
from tradebook.sources.snapshots import latest_snapshot, snapshot_replace, snapshot_sorted
from tradebook.sources.tables import Tables

REPORTS = {
    "payables_report": aging.payables_report,
    "receivables_report": aging.receivables_report,
    "purchase_ledger": ledgers.purchase_ledger,
    "sales_ledger": ledgers.sales_ledger,
    "management_by_job": management.management_by_job,
    "management_by_fuel": management.management_by_fuel,
    "management_detail": management.management_detail,
}

# Operators that must never appear in a report plan: row-at-a-time Python, or all-pairs joins.
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _roots(data_dir):
    return [os.path.join(data_dir, "sf0.001"), os.path.join(data_dir, "odd")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_plan_has_no_python_or_cartesian_step(spark, data_dir, name):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(REPORTS[name](t))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_merged_invoices_are_shuffled_once(spark, data_dir):
    """All windows of the allocation share one partitioning of the documents."""
    plan = _plan(merged_payment_allocation(Tables(spark, os.path.join(data_dir, "sf0.001"))))
    shuffles = [line for line in plan.split("== Initial Plan ==")[-1].splitlines() if "Exchange hashpartitioning(side#" in line]
    assert len(shuffles) == 1


def test_deliveries_are_added_up_without_sorting_all_lines(spark, data_dir):
    """Joining deliveries with all lines would hold both sorted in the task that adds them up."""
    plan = _plan(line_deliveries(Tables(spark, os.path.join(data_dir, "sf0.001"))))
    assert "Join [fuel_id" in plan and "Join [line_id" not in plan


def test_ledger_scans_prune_columns(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(ledgers.purchase_ledger(t))
    # The seller extract is read for a subset of its columns only.
    scans = [line for line in plan.splitlines() if "seller_invoices" in line and "ReadSchema" in line]
    assert scans and all("discount" not in line for line in scans)


def test_job_and_fuel_reports_reconcile(spark, data_dir):
    for root in _roots(data_dir):
        t = Tables(spark, root)
        rec = management.job_and_fuel_reconciliation(t)
        assert rec.where(~F.col("within_rounding")).count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = management.management_by_fuel(Tables(spark, root)).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = spark.createDataFrame(few, management.management_by_fuel(Tables(spark, root)).schema)
        assert many.exceptAll(management.management_by_fuel(Tables(spark, root))).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_purchase_ledger_has_a_row_per_line_and_document(spark, data_dir):
    """Each line has one row per own document, however many deliveries it has."""
    for root in _roots(data_dir):
        t = Tables(spark, root)
        live = F.col("is_deleted") == F.lit(False)
        lines = (
            t.raw("fuel_lines").where(live & (F.col("is_lost") == F.lit(False)))
            .join(t.raw("jobs").where(F.col("status").isin(*ledgers.LEDGER_STATUSES)).select("job_id"), "job_id")
        )
        ls = t.raw("line_sellers").where(live).select("line_seller_id", "line_id", F.col("seller_id").alias("ls_seller"))
        noms = t.raw("nominations").where(
            live & F.col("is_booked") & F.col("is_nominated") & F.col("booked_at").isNotNull()
        ).select("line_seller_id", F.col("job_id").alias("nom_job"))
        base = (
            lines.join(ls, "line_id").where(F.col("ls_seller") == F.col("seller_id"))
            .join(noms, "line_seller_id").where(F.col("nom_job") == F.col("job_id"))
        )
        documents = t.current("seller_invoices").where(live).groupBy("line_id").agg(F.count(F.lit(1)).alias("n"))
        per_line = base.select("line_id").distinct().join(documents, "line_id", "left")
        expected = per_line.agg(F.sum(F.coalesce("n", F.lit(1)))).first()[0] or 0
        assert ledgers.purchase_ledger(t).count() == expected


def test_sales_ledger_keeps_jobs_without_lines(spark, data_dir):
    for root in _roots(data_dir):
        t = Tables(spark, root)
        jobs = t.raw("jobs").where(F.col("status").isin(*ledgers.LEDGER_STATUSES))
        with_lines = t.raw("fuel_lines").where(
            (F.col("is_deleted") == F.lit(False)) & (F.col("is_lost") == F.lit(False))
        )
        bare = jobs.join(with_lines, "job_id", "left_anti").count()
        ledger = ledgers.sales_ledger(t)
        assert ledger.where(F.col("fuel_name").isNull() & F.col("invoice_number").isNull()).count() >= bare


def test_open_exposure_estimates(spark, data_dir):
    for root in _roots(data_dir):
        exp = positions.open_exposure(Tables(spark, root))
        est = exp.where(F.col("basis") == "estimate")
        assert est.where((F.col("paid") != 0) | ~F.col("balance").eqNullSafe(F.col("total"))).count() == 0
        # One row per booking and side.
        assert exp.count() == exp.select("side", "nomination_id").distinct().count()


def test_counterparty_positions_net_the_aging_reports(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, root)
    cfg = ReportConfig(as_of=dt.date(2025, 6, 30))
    pos = positions.open_position_by_counterparty(t, cfg)
    bad = pos.where(
        F.abs(
            F.col("net_position_usd")
            - (F.coalesce(F.col("receivable_usd"), F.lit(0.0)) - F.coalesce(F.col("payable_usd"), F.lit(0.0)))
        )
        > 0.011
    )
    assert bad.count() == 0
    rec_total = aging.receivables_report(t, cfg).where(F.col("customer_name").isNotNull()).agg(
        F.sum("outstanding_amount_usd")
    ).first()[0]
    pos_total = pos.agg(F.sum("receivable_usd")).first()[0]
    assert abs((rec_total or 0.0) - (pos_total or 0.0)) < 0.01 * max(1, pos.count())


def test_snapshots_version_and_order(spark, scratch_dir):
    df = spark.range(0, 1000).select((F.col("id") % 37).alias("k"), F.col("id"))
    target = os.path.join(scratch_dir, "snap")
    first = snapshot_replace(df, target)
    second = snapshot_replace(df.where("k = 0"), target)
    assert first.count() == 1000
    assert second.count() == latest_snapshot(spark, target).count() == df.where("k = 0").count()
    assert sorted(os.listdir(target)) == ["version=0", "version=1"]
    ordered = snapshot_sorted(df, os.path.join(scratch_dir, "sorted"), [F.col("k").desc(), F.col("id").asc()])
    assert "Sort" not in ordered._jdf.queryExecution().toString()
    rows = ordered.orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, 1001))
    keys = [(-r["k"], r["id"]) for r in rows]
    assert keys == sorted(keys)


def test_sorted_job_register_is_in_ledger_order(spark, data_dir, scratch_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    rows = refresh.sorted_job_register(t, os.path.join(scratch_dir, "register")).orderBy("position").collect()
    assert len(rows) == t.raw("jobs").count()
    undated = [r["undated_rank"] for r in rows]
    assert undated == sorted(undated)
    dated = [r for r in rows if r["delivery_start_date"] is not None]
    dates = [r["delivery_start_date"] for r in dated]
    assert dates == sorted(dates, reverse=True)


def test_conform_legacy_reads_odd_text(spark):
    # Made-up legacy rows: a missing marker, junk dates and numbers, and terms written in words.
    cols = ledgers.legacy_text_columns("seller")
    base = {c: "" for c in cols}
    good = dict(base, job_code="G12", stem_date="2021-03-04 10:00:00", date_settled="N\\A", payment_terms="30",
                margin="1.005", misc_cost_item_one_amount="1", misc_cost_item_two_amount="2",
                misc_cost_item_three_amount="3", misc_cost_item_four_amount="4", misc_cost_item_five_amount="5")
    junk = dict(base, job_code="X", stem_date="not a date", payment_terms="30 days", quantity_min="abc",
                misc_cost_item_one_amount="1")
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in (good, junk)], cols)
    out = {r["job_code"]: r for r in ledgers.conform_legacy(df, "seller").collect()}
    g, j = out["G12"], out["X"]
    assert g["stem_date"] == dt.date(2021, 3, 4) and g["date_settled"] is None
    assert g["payment_terms"] == 30 and g["margin"] == 1.01
    assert g["seller_grade_misc_cost"] == 15.0 and g["customer_grade_misc_cost"] == 15.0
    assert g["source_rank"] == 1 and g["job_number"] == 12
    assert j["stem_date"] is None and j["payment_terms"] is None and j["quantity_min"] is None
    assert j["seller_grade_misc_cost"] is None and j["job_number"] == 0 and j["undated_rank"] == 0


def test_counter_figures_follow_the_own_document_type(spark):
    df = spark.createDataFrame(
        [(None, 5.0, 7.0), (0, 5.0, 7.0), (1, 5.0, 7.0)], "own_type int, counter double, deal double"
    )
    got = df.select(
        ledgers.counter_figure(F.col("own_type"), F.col("counter")).alias("shown"),
        ledgers.counter_misc_cost(F.col("own_type"), F.col("counter"), F.col("deal")).alias("misc"),
    ).collect()
    assert [(r["shown"], r["misc"]) for r in got] == [(None, 7.0), (5.0, 5.0), (None, None)]


def test_aging_buckets_add_up(spark, data_dir):
    for root in _roots(data_dir):
        t = Tables(spark, root)
        buckets = positions.aging_buckets(t)
        parts = [c for _, _, c in positions.AGING_BUCKETS] + ["unaged_usd"]
        total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in parts), F.lit(0.0))
        assert buckets.where(F.abs(total - F.coalesce(F.col("total_usd"), F.lit(0.0))) > 0.01 * 7).count() == 0
        seller_total = aging.payables_report(t).agg(F.sum("outstanding_amount_usd")).first()[0] or 0.0
        got = buckets.where(F.col("side") == "seller").agg(F.sum("total_usd")).first()[0] or 0.0
        assert abs(seller_total - got) < 0.01 * max(1, buckets.count())


def test_whole_group_fill_conserves_header_vat(spark, data_dir):
    """With the corrected fill every merged invoice allocates exactly its header VAT, wherever
    the header row sits; the established backward fill may fall short."""
    from tradebook.operators.allocation import invoice_rows, with_allocated_charges

    for root in _roots(data_dir):
        rows = with_allocated_charges(invoice_rows(Tables(spark, root)).where(F.col("merge_code").isNotNull()), True)
        groups = rows.groupBy("side", "job_id", "merge_code").agg(
            F.max("vat").alias("header"),
            F.sum("alloc_vat").alias("allocated"),
            F.sum("weight").alias("weights"),
            F.count_if(F.col("qty").isNull()).alias("missing_qty"),
        )
        # Groups whose quantities are all known, so the weights add up to 1.
        complete = groups.where((F.col("missing_qty") == 0) & (F.abs(F.col("weights") - 1) < 1e-9))
        assert complete.count() > 0
        off = complete.where(F.abs(F.col("header") - F.col("allocated")) > 1e-6 * (F.abs(F.col("header")) + 1))
        assert off.count() == 0


def test_export_sales_ledger_repeated_aed_test_and_its_correction(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    non_aed = (F.col("selling_price_currency") != F.lit("AED")) & F.col("amount_received").isNotNull()
    kept = ledgers.sales_export_rows(Tables(spark, root))
    # As established: the export tests AED twice, so other currencies get no USD receipt.
    assert kept.where(non_aed & F.col("amount_received_usd").isNotNull()).count() == 0
    fixed = ledgers.sales_export_rows(Tables(spark, root), ReportConfig(fix_defects=True))
    assert fixed.where(non_aed & F.col("amount_received_usd").isNotNull()).count() > 0
    assert fixed.count() == kept.count()


def test_line_values_and_unit_economics_rules(spark, data_dir):
    for root in _roots(data_dir):
        t = Tables(spark, root)
        values = management.line_values(t)
        # Open lines are estimates: nothing is paid on them yet.
        assert values.where((F.col("stage") == "open") & F.col("paid_local").isNotNull()).count() == 0
        assert values.where(~F.col("side").isin("seller", "customer")).count() == 0
        economics = management.job_unit_economics(t)
        cancelled = economics.where(F.col("job_status") == "Cancelled Stem")
        for c in ("qty", "margin_per_mt", "buying_price", "selling_price"):
            assert cancelled.where(F.col(c).isNotNull()).count() == 0
        assert economics.count() == economics.select("job_id").distinct().count()
