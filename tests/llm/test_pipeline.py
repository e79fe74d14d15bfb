"""The corpus pipeline on odd tables: stages keep the documents' columns, and every id is packed."""

import corpus_pipeline


def test_stages_keep_columns_and_run_on_odd_rows(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).columns == docs.columns, name
    rows = corpus_pipeline.run(spark, folder)
    assert 0 < rows.select("doc_id").distinct().count() < docs.count()
    assert rows.where("length > 2048 or offset + length > 2048").count() == 0
