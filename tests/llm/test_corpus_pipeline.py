"""The pipeline on tables with nulls and repeated texts."""

import corpus_pipeline


def test_every_stage_keeps_whole_documents(spark, data_root):
    result = corpus_pipeline.run(spark, f"{data_root}/odd").select("doc_id", "decodes").collect()
    ids = {r.doc_id for r in result}
    assert all(r.decodes for r in result)
    assert ids and ids <= {r.doc_id for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id").collect()}
    assert len(result) <= 3 * len(ids)


def test_quality_stage_keeps_a_chosen_document_without_id(spark, scratch):
    rows = [(i, ("junk " if i % 2 else "good ") * 50) for i in range(20)] + [(None, "good " * 50)]  # made up for the test
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(i, 1 - i % 2) for i in range(10)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    kept = [r.doc_id for r in corpus_pipeline.select_quality(spark, docs, scratch).collect()]
    assert None in kept and 0 in kept and 1 not in kept
