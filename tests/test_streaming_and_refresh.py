"""Stream merge across restarts and late files; refresh of all reports into snapshots."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tradebook.operators import performance
from tradebook.plans import aging, management, refresh, results
from tradebook.schema import schema_of
from tradebook.sources.tables import Tables, latest_versions
from tradebook.sources.upsert import CurrentTable
from tradebook.streaming.balances import open_balances, seller_balance_table
from tradebook.streaming.invoice_merge import run_document_merge


def _split_extract(spark, data_dir, folder, parts):
    """Write the customer extract as ``parts`` files split by modification time, oldest first."""
    extract = spark.read.schema(schema_of("customer_invoices")).parquet(
        os.path.join(data_dir, "odd", "customer_invoices.parquet")
    )
    bucket = F.ntile(parts).over(Window.orderBy("modified_at", "id"))
    tagged = extract.withColumn("_part", bucket)
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i}")
        tagged.where(F.col("_part") == i).drop("_part").write.parquet(path)
        paths.append(path)
    return extract, paths


def test_stream_merge_survives_restarts_and_late_files(spark, data_dir, scratch_dir):
    extract, parts = _split_extract(spark, data_dir, os.path.join(scratch_dir, "parts"), 3)
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    target = CurrentTable(spark, os.path.join(scratch_dir, "current"), schema_of("customer_invoices"), buckets=4)
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    # First run sees two files; the restarted run picks up the third from the same checkpoint.
    for i, part in enumerate(parts):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(source, f"{i}-{name}"))
        if i == 1:
            run_document_merge(source, target, checkpoint)
    final = run_document_merge(source, target, checkpoint).read()
    expected = latest_versions(extract)
    assert final.count() == expected.count() == extract.select("id").distinct().count()
    assert final.exceptAll(expected).count() == 0
    # Re-running with nothing new changes nothing.
    again = run_document_merge(source, target, checkpoint).read()
    assert again.exceptAll(expected).count() == 0 and again.count() == expected.count()


def test_new_checkpoint_and_newest_first_lose_nothing(spark, data_dir, scratch_dir):
    extract, parts = _split_extract(spark, data_dir, os.path.join(scratch_dir, "parts"), 2)
    target = CurrentTable(spark, os.path.join(scratch_dir, "current"), schema_of("customer_invoices"), buckets=4)
    for i in (1, 0):
        final = run_document_merge(parts[i], target, os.path.join(scratch_dir, f"checkpoint-{i}")).read()
    expected = latest_versions(extract)
    assert final.count() == expected.count() and final.exceptAll(expected).count() == 0


def test_merge_replay_of_a_batch_is_idempotent(spark, data_dir, scratch_dir):
    schema = schema_of("customer_invoices")
    extract = spark.read.schema(schema).parquet(os.path.join(data_dir, "odd", "customer_invoices.parquet"))
    cut = F.lit("2024-01-01").cast("timestamp_ntz")
    older, newer = extract.where(F.col("modified_at") < cut), extract.where(F.col("modified_at") >= cut)
    target = CurrentTable(spark, os.path.join(scratch_dir, "merge"), schema, buckets=4)
    for batch in (older, newer, newer):  # the last one is a replay after a restart
        target.merge(batch)
    current = target.read()
    assert current.exceptAll(latest_versions(extract)).count() == 0
    assert current.count() == extract.select("id").distinct().count()


def test_a_small_batch_rewrites_only_its_buckets(spark, data_dir, scratch_dir):
    """A merged row leaves the files of other buckets alone, and a merge that died before its end doesn't count."""
    schema = schema_of("customer_invoices")
    extract = spark.read.schema(schema).parquet(os.path.join(data_dir, "odd", "customer_invoices.parquet"))
    target = CurrentTable(spark, os.path.join(scratch_dir, "buckets"), schema, buckets=8)
    target.merge(extract)
    before = set(target.read().inputFiles())
    one = latest_versions(extract).limit(1).withColumns({"modified_at": F.lit("2099-01-01").cast("timestamp_ntz"), "balance": F.lit(-1.0)})
    one = spark.createDataFrame(one.collect(), schema)
    one.withColumn("bucket", F.lit(0)).write.partitionBy("bucket").parquet(f"{target.path}/data/version=1")  # no list of buckets follows
    assert set(target.read().inputFiles()) == before
    target.merge(one)
    after = set(target.read().inputFiles())
    folders = lambda files: {os.path.dirname(file) for file in files}
    assert len(folders(before - after)) == len(folders(after - before)) == 1
    assert target.read().where("balance = -1").count() == 1 and target.read().count() == extract.select("id").distinct().count()


def test_balances_follow_late_and_deleted_versions(spark, data_dir, scratch_dir):
    """Balances after many small batches in a bad order equal those of a single one."""
    t = Tables(spark, os.path.join(data_dir, "odd"))
    extract = t.raw("seller_invoices")
    whole, parts = (seller_balance_table(t, os.path.join(scratch_dir, name)) for name in ("whole", "parts"))
    whole.merge(extract)
    for part in (2, 0, 1, 0):
        parts.merge(extract.where(F.pmod(F.xxhash64("id", "modified_at"), F.lit(3)) == part))
    got, expected = ({r.seller_id: (r.open_documents, round(r.balance_usd, 4)) for r in open_balances(table).collect()} for table in (parts, whole))
    assert got == expected and got


def test_refreshed_job_results_equal_a_full_run(spark, data_dir, scratch_dir):
    t, path = Tables(spark, os.path.join(data_dir, "odd")), os.path.join(scratch_dir, "results")
    results.job_result_refresh(t, path)
    stored = {r.job_id: round(r.result_usd, 4) for r in results.job_result_store(t, path).read().collect() if round(r.result_usd, 4)}
    full = {r.job_id: round(r.result_usd, 4) for r in results._job_results(results._versions(t), t).collect() if round(r.result_usd, 4)}
    assert stored == full


def test_refresh_stores_every_report(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    summary = {r["report"]: r for r in refresh.refresh_reports(spark, root, os.path.join(scratch_dir, "refresh")).collect()}
    assert len(summary) == 11
    direct = aging.payables_report(Tables(spark, root)).count()
    assert summary["payables_report"]["rows"] == direct
    for row in summary.values():
        assert os.path.isdir(row["snapshot"])
        assert any(name.startswith("version=") for name in os.listdir(row["snapshot"]))


def test_refresh_works_out_shared_rows_once(spark, data_dir, scratch_dir):
    """Reports made from stored rows equal those made on their own, and each shared table is stored a single time."""
    root, target = os.path.join(data_dir, "odd"), os.path.join(scratch_dir, "refresh")
    refresh.refresh_reports(spark, root, target)
    shared = os.path.join(target, "shared")
    assert {"line_deals", "management_lines", "payable_documents", "receivable_documents"} <= set(os.listdir(shared))
    assert all(os.listdir(os.path.join(shared, name)) == ["version=0"] for name in os.listdir(shared))
    for name, report in (("management_by_job", management.management_by_job), ("payables_export", aging.payables_export)):
        stored = spark.read.parquet(os.path.join(target, name, "version=0"))
        amounts = [c for c, kind in stored.dtypes if kind == "double"]
        whole = lambda df: df.withColumns({c: F.round(c, 0) for c in amounts})  # sums may differ in their last digits
        other = whole(report(Tables(spark, root)))
        assert stored.count() == other.count() and whole(stored).exceptAll(other).count() <= stored.count() // 100


def test_delays_come_from_summaries_within_their_error(spark, data_dir, tmp_path):
    """Quantiles of years, and of a run of months over all customers, against the exact shares."""
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    monthly = performance.monthly_payment_delays(t)
    jobs = t.raw("jobs").select("job_id", "customer_id").where("customer_id IS NOT NULL")
    docs = t.current("customer_invoices").where("NOT is_deleted AND type = 0 AND status IN (50, 60) AND total <> 0").join(jobs, "job_id")
    days = docs.selectExpr("customer_id", "date(coalesce(settled_at, acknowledged_at)) AS received", "datediff(coalesce(settled_at, acknowledged_at), due_at) AS late")
    exact = {}
    for row in days.where("late IS NOT NULL").collect():
        exact.setdefault((row.customer_id, row.received.year), []).append(row.late)
        if row.received.year in (2022, 2023):
            exact.setdefault("both", []).append(row.late)
    got = {(r.customer_id, r.year): r for r in performance.yearly_payment_delays(monthly).collect()}
    got["both"] = performance.payment_delays(monthly.where("year(month) IN (2022, 2023)")).first()
    assert got.keys() == exact.keys()
    for key, row in got.items():
        late = exact[key]
        assert row.documents == len(late)
        for share, value in ((0.5, row.median_days), (0.9, row.p90_days)):
            assert value in late and sum(x < value for x in late) <= (share + 0.02) * len(late)
            assert sum(x <= value for x in late) >= (share - 0.02) * len(late)
