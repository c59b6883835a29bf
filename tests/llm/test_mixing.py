from collections import Counter

from corpora import documents

from pulsegrid.llm import mixing


def test_every_source_is_within_one_block_of_its_share():
    parts = {"a": 50, "b": 30, "c": 13, "d": 6, "e": 1}
    total, seen = sum(parts.values()), Counter()
    slots = mixing.period_slots(parts)
    assert [s for _, _, s in slots] == list(range(total))
    for name, block, slot in slots:
        assert block == seen[name]
        seen[name] += 1
        assert all(abs(seen[p] - w * (slot + 1) / total) < 1 for p, w in parts.items())


def test_all_documents_get_places_of_their_own(spark):
    docs = documents(spark, ["t"] * 500, extra=True)
    rows = mixing.mixed_order(docs, {"s0": 3, "s1": 1}, block=2, group_rows=50).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(500)) and len({r["position"] for r in rows}) == 500
    order = [r["source"] if r["source"] in ("s0", "s1") else "rest" for r in sorted(rows, key=lambda r: r["position"])]
    for end in range(10, 220, 10):  # no source has run out yet
        counts = Counter(order[:end])
        assert abs(counts["s0"] - 0.6 * end) <= 2 and abs(counts["rest"] - 0.2 * end) <= 2


def test_mixed_documents_keep_all_rows_and_columns(spark):
    docs = documents(spark, [None, "", "x"] * 30, extra=True)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and sorted(map(str, mixed.collect())) == sorted(map(str, docs.collect()))
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_weights_lift_small_sources(spark):
    docs = documents(spark, ["t"] * 90).selectExpr("doc_id", "if(doc_id < 81, 'large', 'small') AS source")
    parts = mixing.balanced_parts({81: 1, 9: 1})
    assert 2.9 < parts["81"] / parts["9"] < 3.1
    order = [r["source"] for r in mixing.mixed_order(docs, block=1).orderBy("position").collect()]
    for end in range(1, 36):  # the small one has not run out yet
        assert abs(order[:end].count("small") - end / 4) <= 1


def test_each_of_many_small_sources_keeps_to_its_share(spark):
    docs = spark.range(8000).selectExpr(
        "id AS doc_id", "if(id < 4000, 'large', if(id < 4010, null, concat('s', id % 399))) AS source")
    rows = mixing.mixed_order(docs, block=1, group_rows=100).orderBy("position").collect()
    assert len({r["position"] for r in rows}) == len({r["doc_id"] for r in rows}) == 8000
    sizes, seen = Counter(r["source"] for r in rows), Counter()
    assert len(sizes) == 401
    whole = sum(n ** 0.5 for n in sizes.values())
    for end, row in enumerate(rows[:3500], 1):  # no source has run out yet
        seen[row["source"]] += 1
        if end % 100 == 0:
            assert all(abs(seen[s] - end * n ** 0.5 / whole) < (1.5 if s != "large" else 5) for s, n in sizes.items())
