"""The pipeline end to end on a small data set."""

import corpus_pipeline


def test_every_stage_keeps_the_documents_columns(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tiny_dir).checkpoint()
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before
        before = docs.count()
    assert docs.where("text rlike 'AKIA[A-Z0-9]{16,}'").isEmpty()
    packed = corpus_pipeline.run(spark, tiny_dir)
    assert packed.select("doc_id").distinct().count() == before
