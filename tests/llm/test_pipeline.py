from collections import Counter

from corpora import documents, prose

import corpus_pipeline


def test_sequences_follow_the_source_mix(spark):
    docs = documents(spark, [prose(i, 20 + 37 * i % 300) for i in range(3000)]).selectExpr(
        "doc_id", "text", "lang", "if(doc_id % 10 = 0, 'small', 'large') AS source", "n_chars")
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    rows = corpus_pipeline.packed(spark, mixed, "").orderBy("sequence_id", "offset").collect()
    assert {r["doc_id"] for r in rows} == set(range(3000))
    whole = sum(r["length"] for r in rows)
    assert len({r["sequence_id"] for r in rows}) <= 1.03 * whole / 2048 + 2
    tokens, seen = [Counter() for _ in range(5)], 0
    for r in rows:
        tokens[seen * 5 // whole]["small" if r["doc_id"] % 10 == 0 else "large"] += r["length"]
        seen += r["length"]
    shares = [part["small"] / part.total() for part in tokens]
    # One document in ten, but a weight of one in four until the source has run out.
    assert 0.2 < shares[0] < 0.3 and max(shares[3:]) < 0.03
