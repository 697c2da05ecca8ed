"""The pipeline's stages on a small table with odd rows."""

import corpus_pipeline
from quarry.session import read_table
from tests.oracle import data_dir


def test_stages_keep_columns_and_take_effect(spark):
    folder = data_dir("sf0.001")
    docs = read_table(spark, folder, "documents")
    odd = spark.createDataFrame([(None, None, None, None, None), (0, "", "en", "s", 0)], docs.schema)
    docs, columns = docs.unionByName(odd).unionByName(docs.limit(20)), docs.columns
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), f"test-{name}")
        assert docs.columns == columns
        assert name == "mixing" or docs.count() < left
        left = docs.count()
    tokens = corpus_pipeline.encode(spark, docs, folder)
    assert tokens.count() == left
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
