"""The corpus pipeline over a folder of tables with odd rows."""

import corpus_pipeline
from stormcast.llm.storage import stored
from stormcast.sources.tables import read_table


def test_stages_keep_columns_and_take_effect(spark, odd):
    docs = read_table(spark, odd, "documents")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, odd))
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[1] < counts[0]
    assert docs.where("text rlike 'AKIA[A-Z0-9]{14,}'").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
