import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from corpora import documents, odd_texts, prose

from pulsegrid.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_every_token_has_one_place(spark, tokenizer):
    texts = [*odd_texts(), *(prose(i, 20 + 37 * i % 1500) for i in range(300)), "a  b\n\n c ", "x\n", " \n y",
             "a <|endoftext|>b  <|endoftext|><|endoftext|> \n c", "a  <|endoftext|>  ", "<|endoftext"]
    rows = packing.packed_documents(documents(spark, texts).repartition(5), packing.vocabulary_path()).collect()
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        part = np.array(ids[r["doc_id"]][r["start"]:r["start"] + r["length"]], "<u4")
        assert len(part) == r["length"] and zlib.crc32(part.tobytes()) == r["ids_crc32"]
    for doc, own in pieces.items():
        own.sort(key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(len(own)))
        assert sum(r["length"] for r in own) == len(ids[doc])
        assert all(r["length"] == packing.SEQUENCE for r in own[1:])
    assert len(pieces) == len(texts)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE
    least = sum(map(len, ids)) / packing.SEQUENCE
    assert len(sequences) <= 1.03 * least + 2


def test_best_fit_takes_the_fullest_bin_with_room():
    where, bins = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins == 2 and where[0] == where[2] and where[1] == where[3] == where[4]


def test_empty_table(spark):
    assert packing.packed_documents(documents(spark, ["x"]).limit(0), packing.vocabulary_path()).count() == 0
