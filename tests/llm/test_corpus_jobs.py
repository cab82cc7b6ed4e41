import corpus_pipeline
from feedrecon.llm import jobs


def test_jobs_cover_their_tables(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    for job in (jobs.near_duplicate_classes, jobs.toxic_documents, jobs.document_secrets, jobs.document_fingerprints, jobs.sharded_documents):
        assert job(spark, small_dir).count() == docs
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").count()
    assert jobs.judged_urls(spark, small_dir).count() == jobs.archived_pages(spark, small_dir).count() == pages


def test_pipeline_keeps_only_clean_documents(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    leaked = jobs.leaked_items(spark, small_dir)
    assert packed.count() > 0
    assert packed.join(leaked, "doc_id").count() == 0


def test_every_stage_takes_odd_rows(spark, small_dir):
    columns = "doc_id long, text string, lang string, source string, n_chars long, _key string, row string, text_id string, secrets string"
    text = "A made-up text that says nothing of interest to anybody, but has a few more words. password = hunter22"
    other = ["en", "web", 9, "k", "r", "t", "s"]
    rows = [(1, text, *other), (1, text, *other), (2, None, *[None] * 7), (3, "", *other), (None, "no id " * 40_000, *other)]
    for rows, ids in ((rows, ["1", "2", "None"]), ([], [])):
        docs = spark.createDataFrame(rows, columns)
        for name, stage in corpus_pipeline.STAGES:
            before, docs = docs, stage(spark, docs, small_dir)
            assert name == "packing" or docs.schema.simpleString() == before.schema.simpleString()
            if name == "secrets":
                assert sorted(str(r["doc_id"]) for r in docs.collect()) == ids
                assert all("hunter22" not in (r["text"] or "") for r in docs.collect())
        assert sorted({str(r["doc_id"]) for r in docs.collect()}) == ids
