import re

import numpy as np
import xxhash
from corpora import documents, odd_texts, prose

from pulsegrid.llm import nearcopies
from pulsegrid.llm.components import components


def plain_fingerprint(text):
    """Bit by bit, as the definition reads."""
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(len(words) - 3, 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(marks, radius):
    group = list(range(len(marks)))
    for i in range(len(marks)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= radius and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_matches_brute_force(spark):
    texts = odd_texts()[:7] + odd_texts()[8:] + ["ÀB c D e F", "àb c d e f"]
    texts += [prose(i % 20, 400) + " " + prose(100 + i, 1 + i % 9) for i in range(120)]
    marks = [plain_fingerprint(t) for t in texts]
    rows = nearcopies.near_copies(documents(spark, texts, extra=True).repartition(3)).collect()
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in rows}
    assert got == {i: x for i, x in enumerate(zip(marks, plain_components(marks, 4), strict=True))}
    assert len({c for _, c in got.values()}) < len(texts) - 50


def test_every_near_pair_is_found():
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 2**64, 300, dtype=np.uint64)
    for _ in range(3):
        codes = np.r_[codes, codes[:300] ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64))]
    group = np.sort(rng.integers(0, 4, len(codes)))
    apart = np.bitwise_count(codes[:, None] ^ codes)
    for radius in (0, 1, 3, 4, 8):
        near = np.triu((apart <= radius) & (group[:, None] == group), 1)
        found = set()
        for a, b in nearcopies.hits(codes, group, radius):
            found |= set(zip(a.tolist(), b.tolist(), strict=True))
        assert found == set(zip(*(x.tolist() for x in np.nonzero(near)), strict=True))


def test_large_groups_are_cut_without_losing_links(spark):
    rng = np.random.default_rng(6)
    near = np.unique(np.uint64(77) ^ (np.uint64(1) << rng.integers(0, 64, 60).astype(np.uint64)))
    codes = spark.createDataFrame([(int(c),) for c in near.view(np.int64)], "code long")
    links = nearcopies.near_links(codes, 4, slice_rows=8)
    assert {r["component"] for r in components(links).collect()} == {int(near.view(np.int64).min())}


def test_bands_meet_for_every_difference():
    for keys in (10, 10**7, 10**10):
        tables = [set(t) for t in nearcopies.bands(4, keys)]
        rng = np.random.default_rng(7)
        for _ in range(200):
            differing = set(rng.choice(64, 4, replace=False).tolist())
            assert any(not t & differing for t in tables)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(50)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (1, 0)], "a long, b long")
    got = {r["node"]: r["component"] for r in components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(50)}


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ["a b c d e", "A B c d e", None, "", "other words stand here now"], extra=True)
    kept = nearcopies.drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 4]
    assert nearcopies.drop_near_copies(docs.limit(0)).count() == 0
