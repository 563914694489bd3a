import os

import corpus_pipeline


def test_stages_keep_good_documents_once(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    good = docs.join(spark.read.parquet(os.path.join(small_dir, "labels.parquet")), "doc_id").where("quality = 1")
    kept = corpus_pipeline.reject_poor(spark, docs, small_dir)
    assert kept.columns == docs.columns
    assert kept.join(good, "doc_id", "left_semi").count() >= 0.97 * good.count()
    rows = docs.limit(20).union(docs.limit(20))
    once = corpus_pipeline.drop_copies(spark, rows, small_dir)
    assert once.count() == once.select("text").distinct().count() == docs.limit(20).select("text").distinct().count()
    result = corpus_pipeline.run(spark, small_dir)
    assert 0 < result.count() < docs.count()
    assert result.where("n_tokens = 0").count() == 0
