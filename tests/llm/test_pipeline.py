"""The corpus pipeline, stage by stage on a small table."""

import corpus_pipeline
from fidelis.sources.tables import read_table


def test_stages_keep_columns_and_take_effect(spark, sf001):
    docs = source = read_table(spark, sf001, "documents")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).persist()
        assert docs.columns == source.columns and docs.dtypes == source.dtypes, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0.5 * counts[0]
    tokens = corpus_pipeline.tokenize(spark, docs, sf001)
    assert tokens.count() == docs.count() and tokens.filter("n_tokens < 1").count() == 0
    assert corpus_pipeline.run(spark, sf001).count() == tokens.count()
