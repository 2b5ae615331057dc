"""Byte-pair encoding against the reference library, on texts and through appends and edits."""

import hashlib
import os
import random

import pytest
import tiktoken

from ledgerlens.llm import byte_pairs

BITS = ["a", "b", "t", "the", "tion", " ", "  ", "\n", "'", "'r", "'s", "é", "语", "　", "😀", "1", "#", "x" * 7]


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _random_text(rng, most):
    return "".join(rng.choices(BITS, k=rng.randint(0, most)))


def test_documents_get_the_ids_of_the_library_and_decode_to_their_bytes(documents, library):
    rng = random.Random(5)
    texts = [None, "", " ", "<|endoftext|>", "word " * 30000, "z" * 5000, "same", "same"] + [_random_text(rng, 60) for _ in range(200)]
    docs = documents(texts).withColumnRenamed("lang", "ids").withColumnRenamed("source", "n_tokens")
    rows = {r.doc_id: r for r in byte_pairs.encoding_digest(docs).collect()}
    ids = {r.doc_id: r.ids for r in byte_pairs.encode(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        expected = library.encode_ordinary(text or "")
        assert ids[i] == expected
        assert rows[i].n_tokens == len(expected)
        assert rows[i].ids_sha256 == hashlib.sha256(",".join(map(str, expected)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_a_text_encoded_in_parts_has_the_same_digest(documents, monkeypatch):
    docs = documents(["one two three, four! " * 50, None, "five"])
    whole = sorted(byte_pairs.encoding_digest(docs).collect())
    monkeypatch.setattr(byte_pairs, "BLOCK_PIECES", 7)
    assert sorted(byte_pairs.encoding_digest(docs).collect()) == whole


def test_appends_and_edits_give_the_encoding_of_the_new_text(ranks, library):
    vocabulary, rng = byte_pairs.BytePairs(ranks), random.Random(9)
    for _ in range(150):
        text = byte_pairs.EncodedText(vocabulary, _random_text(rng, 20))
        for _ in range(5):
            expected = text.text
            if rng.random() < 0.4:
                more = _random_text(rng, 4)
                text.append(more)
                expected += more
            else:
                start = rng.randint(0, len(expected))
                end, new = rng.randint(start, len(expected)), _random_text(rng, 4)
                text.replace(start, end, new)
                expected = expected[:start] + new + expected[end:]
            assert text.text == expected and text.ids() == library.encode_ordinary(expected)


def test_every_prefix_keeps_its_last_token(ranks, library):
    text = byte_pairs.EncodedText(byte_pairs.BytePairs(ranks), "unbelievable")
    (_, raw, last), = text.pieces
    whole = byte_pairs.BytePairs(ranks)
    for end in range(1, len(raw) + 1):
        assert whole.read_back(last, 0, end) == library.encode_ordinary(raw[:end].decode())


def test_a_vocabulary_can_lie_elsewhere(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    other = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    assert byte_pairs.encode(documents(["A tree grows."]), path).first().ids == other.encode_ordinary("A tree grows.")
    assert byte_pairs.encode(documents(["x"]).limit(0), path).count() == 0
