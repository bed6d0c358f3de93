import corpus_pipeline
from quadforge.sources.tables import read_table


def test_stages_keep_columns_and_shrink_the_corpus(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, sf0001)
        if stage is not corpus_pipeline.pack:
            assert out.columns == docs.columns
        docs = out
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] == sizes[-2] > 0
    assert corpus_pipeline.run(spark, sf0001).count() == sizes[-1]
