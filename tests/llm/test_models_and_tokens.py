"""Token storage by exact round trip, and the small models by accuracy on unseen texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from roadlens.llm import byte_network, token_store, toxicity
from roadlens.llm.stages import scratch_path


@pytest.mark.parametrize("bits", [1, 7, 11, 16, 17])
def test_packed_ids_come_back_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001)
    packed = token_store.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (token_store.unpack(packed, bits, 0, 1001) == ids).all()
    assert (token_store.unpack(packed, bits, 313, 99) == ids[313:412]).all()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_stored_tokens_equal_direct_encoding(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    direct = Tokenizer.from_file(file)
    texts = {3: "It's  Ünusual, isn't it?\n\tYes...", 1: None, 2: "a\x01b \x1c é ΑΣ <|endoftext|> x", 7: "", 5: "word " * 300, 6: "İstanbul, DİYARBAKIR."}
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), path, file)
    found = {r["doc_id"]: r for r in token_store.document_digests(spark, path).collect()}
    start = 0
    for doc_id in sorted(texts):
        ids = [*direct.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
        assert token_store.read_document(spark, path, doc_id).tolist() == ids
        assert (found[doc_id]["start"], found[doc_id]["n_tokens"]) == (start, len(ids))
        start += len(ids)


def prose(draw: random.Random, words: int) -> str:
    return " ".join(draw.choice(["the", "river", "runs", "slowly,", "past", "green", "hills.", "Birds"]) for _ in range(words))


def test_quality_network_tells_unseen_junk_from_prose():
    draw = random.Random(1)
    made = [(prose(draw, 80), 1) if i % 3 else (prose(draw, 60).upper().replace(" ", "!! "), 0) for i in range(240)]
    network = byte_network.fit([t for t, _ in made[:160]], [y for _, y in made[:160]])
    scores = network.scores([t.encode() for t, _ in made[160:]])
    assert np.mean((scores > 0.5) == np.array([y for _, y in made[160:]])) > 0.95
    assert 0 <= network.scores([b""])[0] <= 1


def test_chain_finds_unseen_toxic_texts(spark):
    # "grobnik" and its endings stand for insults; the word is made up for this test.
    draw = random.Random(2)
    made = [(prose(draw, 60) + (f" grobnik{draw.choice('abcdef')}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(300)]
    labels = np.array([[i % 2, y] for i, (_, y) in enumerate(made)], dtype=float)
    chain = toxicity.fit_chain([t for t, _ in made[:200]], labels[:200])
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(made[200:])] + [(-1, None)], "doc_id long, text string")
    found = {r["doc_id"]: r["toxic"] for r in toxicity.with_categories(docs, chain, ["first", "toxic"]).collect()}
    assert np.mean([(found[i] > 0.5) == y for i, (_, y) in enumerate(made[200:])]) > 0.95
    assert found[-1] < 0.5
