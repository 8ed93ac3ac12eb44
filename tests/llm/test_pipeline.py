"""All stages from documents to packed sequences, on a small table with unusual columns."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_all_stages_on_unusual_columns(spark, data_root, tmp_path):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").dropDuplicates(["doc_id"])
    extra = {"spans": F.lit("x"), "secrets": F.lit(2), "quality": F.lit(None).cast("string"), "row": F.lit(1), "content": F.lit(b"c"), "node": F.lit(3)}
    docs.withColumns(extra).select(*extra, *[c for c in docs.columns if c != "doc_id"], "doc_id").write.parquet(str(tmp_path / "documents.parquet"))
    folder = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = folder
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, kept, str(tmp_path)).write.parquet(str(tmp_path / name))
        after = spark.read.parquet(str(tmp_path / name))
        assert after.columns == folder.columns and after.count() <= kept.count(), name
        kept = after
    assert kept.where("spans <> 'x' OR secrets <> 2 OR quality IS NOT NULL OR row <> 1 OR node <> 3").count() == 0
    assert kept.count() > 300 and kept.count() == kept.select("doc_id").distinct().count()
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == kept.count()


def test_no_documents(spark, data_root, tmp_path):
    spark.read.parquet(f"{data_root}/odd/documents.parquet").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
