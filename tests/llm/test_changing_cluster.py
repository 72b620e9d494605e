"""Results stay the same when the number of cores changes between the reads of a table."""

from pyspark.sql import functions as F

from tradebook.llm import exact_duplicates, near_duplicates, repeated_passages, storage, warc

PARALLELISM = "spark.sql.leafNodeDefaultParallelism"


def _changing(spark, monkeypatch):
    """Every table that is stored changes the number of cores that Spark counts on."""
    cores, write = iter([3, 40, 1, 16, 2, 30] * 40), storage.stored

    def stored(table, name):
        out = write(table, name)
        spark.conf.set(PARALLELISM, str(next(cores)))
        return out

    for module in (storage, exact_duplicates, near_duplicates, warc):
        monkeypatch.setattr(module, "stored", stored)


def _files(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).repartitionByRange(5, schema.split()[0]).write.parquet(path)
    return spark.read.parquet(path)


def test_documents(spark, tmp_path, monkeypatch):
    words = [f"w{i}" for i in range(4000)]
    texts = [" ".join(words[i * 7 : i * 7 + 120]) for i in range(300)]
    rows = [(i, texts[i % 300] + (" end" if i >= 600 else "")) for i in range(900)]
    docs = _files(spark, rows, "doc_id long, text string", str(tmp_path / "docs"))
    removed = {r.doc_id: r.n_removed for r in repeated_passages.without_repeated_passages(docs).collect()}
    near = sorted(r.doc_id for r in near_duplicates.without_near_copies(docs).collect())
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        _changing(spark, monkeypatch)
        kept = exact_duplicates.without_exact_copies(docs)
        spark.conf.set(PARALLELISM, "64")
        assert sorted(r.doc_id for r in kept.collect()) == [*range(300), *range(600, 900)]
        assert sorted(r.doc_id for r in near_duplicates.without_near_copies(docs).collect()) == near
        assert {r.doc_id: r.n_removed for r in repeated_passages.without_repeated_passages(docs).collect()} == removed
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)
        spark.conf.unset(PARALLELISM)


def test_archives(spark, tmp_path, monkeypatch):
    # Made-up pages that hold a record of an archive themselves.
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = spark.createDataFrame([(i, f"http://a/{i}", f"<p>{i}" + "x" * 3000 + inner + "y" * i) for i in range(200)], "page_id long, url string, html string")
    path = str(tmp_path / "archives")
    warc.write_archives(pages.repartition(3), path)
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        _changing(spark, monkeypatch)
        got = warc.read_archives(spark, path)
        spark.conf.set(PARALLELISM, "50")
        rows = got.collect()
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)
        spark.conf.unset(PARALLELISM)
    assert sorted(r.page_id for r in rows) == list(range(200)) and all(r.intact for r in rows)


def test_row_numbers_tell_all_rows_apart(spark, tmp_path):
    docs = _files(spark, [(i,) for i in range(5000)], "doc_id long", str(tmp_path / "a b"))
    for table in (docs, docs.where("doc_id > 10"), docs.repartition(4), docs.limit(0)):
        rows = storage.numbered(table, "n")
        assert rows.select("n").distinct().count() == table.count() and rows.where("n IS NULL").count() == 0
    assert storage.numbered(docs, "n").orderBy("doc_id").select(F.col("n")).first() == storage.numbered(docs, "n").orderBy("doc_id").select("n").first()
