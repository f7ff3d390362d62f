import os

import corpus_pipeline
from obsflow.llm import jobs, pieces


def test_stages_over_the_documents(spark, sf01):
    """Every stage only removes documents or changes their texts, and the result decodes to clean texts."""
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    out = corpus_pipeline.run(spark, sf01)
    assert out.columns == [*docs.columns, "piece_ids"]
    left = pieces.decode(out, jobs.read_piece_model()).collect()
    before = {r.doc_id: r for r in docs.collect()}
    assert 500 < len(left) < len(before) and len({r.doc_id for r in left}) == len(left)
    assert all(r.decoded == r.text and len(r.text) == r.n_chars for r in left)
    assert sum(r.text != before[r.doc_id].text for r in left) > 10
