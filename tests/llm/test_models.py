"""The numpy parts, against plain versions of the same thing."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from dimsmith.llm import byte_bpe, language_id, toxicity
from dimsmith.llm.benchmark_leaks import Passages
from dimsmith.llm.byte_bpe import SPLIT_PATTERN, PartCounter, PartEncoder, join_tokens, read_ranks
from dimsmith.llm.edited_counts import CountTree, count_edited
from dimsmith.llm.sharding import permute
from dimsmith.llm.superminhash import signature_length, signatures
from dimsmith.llm.words import hash_words, mix

CHARACTERS = " \n\t'slredt12!?ab ñ́ \U0001f600漢"


@pytest.fixture(scope="module")
def tokens():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def some_text(rng: random.Random, length: int) -> str:
    return "".join(rng.choices(CHARACTERS, k=length))


def test_encoding_equals_tiktoken(tokens):
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={token: rank for rank, token in enumerate(tokens)})
    encoder, rng = PartEncoder(tokens), random.Random(1)
    for text in ["", "a" * 3000, " " * 500, "<|endoftext|>", *(some_text(rng, rng.randint(1, 60)) for _ in range(2000))]:
        ids = encoder.encode(text).tolist()
        assert ids == plain.encode_ordinary(text)
        assert b"".join(tokens[i] for i in ids).decode() == text


def test_edited_tree_equals_encoding_anew(tokens):
    encoder, counter, rng = PartEncoder(tokens), PartCounter(tokens), random.Random(2)
    for _ in range(400):
        text = some_text(rng, rng.choice([0, 3, 60, 1500]))
        tree = CountTree(text, counter)
        for _ in range(4):
            start, length = rng.randint(0, len(text) + 2), rng.choice([0, 1, 40, 900])
            new = some_text(rng, rng.choice([0, 1, 9, 500]))
            tree.replace(start, length, new)
            start = min(start, len(text))
            text = text[:start] + new + text[start + length:]
            assert tree.text() == text
            assert tree.n_tokens == len(encoder.encode(text))


def test_an_edit_encodes_its_surroundings_only(tokens):
    tree = CountTree("one more word " * 5000, PartCounter(tokens))
    tree.replace(30_000, 3, "new")
    assert tree.encoded < 20


@pytest.mark.parametrize("count", [1, 2, 5, 64, 65, 1000])
def test_permutation_reaches_every_place_once(count):
    assert sorted(permute(np.arange(count), count, seed=3)) == list(range(count))


def test_signatures_agree_as_often_as_sets_overlap():
    values = mix(np.arange(1300, dtype=np.uint64) + np.uint64(7))
    length = signature_length(1000)
    both = signatures(np.concatenate([values[:1000], values[300:]]), np.repeat([0, 1], 1000), 2, length)
    assert abs((both[0] == both[1]).mean() - 700 / 1300) < 0.05


def test_later_classifiers_use_earlier_ones():
    rng = np.random.default_rng(0)
    x = (rng.random((3000, 30)) < 0.2).astype(np.float32)
    first = x[:, :4].sum(axis=1) > 1
    second = first & (x[:, 5] > 0)
    weights = toxicity.fit_chain(x, np.column_stack([first, second]).astype(np.float32))
    assert [len(w) for w in weights] == [31, 32]
    assert ((toxicity.chained(x, weights) > 0.5) == np.column_stack([first, second])).mean() > 0.95


def test_passage_found_in_spite_of_replaced_words():
    words = hash_words([str(i).encode() for i in range(40)])
    passages, other = Passages([([7], words)]), hash_words([b"x%d" % i for i in range(90)])
    changed = words.copy()
    changed[4::9] = 1
    assert passages.find(np.concatenate([other, changed, other])) == [(7, 36)]
    assert passages.find(np.concatenate([other, words[:11], other])) == []
    assert passages.find(other[:0]) == []


def test_tokens_of_several_lists_are_joined_in_place():
    vocabulary = pa.array([b"a", b"\xc3", b"\xa9 b"], pa.binary())
    ids = pa.array([[0, 0], None, [1, 2], [], [2]], pa.list_(pa.int32()))
    assert join_tokens(vocabulary, ids).to_pylist() == [b"aa", b"", b"\xc3\xa9 b", b"", b"\xa9 b"]
    assert join_tokens(vocabulary, ids[2:4]).to_pylist() == [b"\xc3\xa9 b", b""]
    assert join_tokens(vocabulary, ids[:0]).to_pylist() == []


def test_invalid_bytes_count_as_replacement_characters(spark):
    # Made up: a text with a byte that is not valid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, 'en' AS lang, cast(unhex('6162FF63') AS string) AS text, "
                     "array(named_struct('start', 1, 'length', 1, 'text', 'x')) AS edits")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    assert bytes(byte_bpe.encode_documents(docs, ranks).first().decoded).decode() == "ab�c"
    assert count_edited(docs, ranks).first().n_tokens > 0
    assert language_id.identify(docs, language_id.train(docs)).first().lang_pred == "en"


def test_ten_words_with_two_replaced_are_always_found():
    words = hash_words([b"w%d" % i for i in range(10)])
    passages, other = Passages([([7], words)]), hash_words([b"x%d" % i for i in range(30)])
    for i in range(10):
        for j in range(i):
            changed = words.copy()
            changed[[i, j]] = other[[i, j]]
            assert passages.find(np.concatenate([other[:13], changed, other[13:]])) == [(7, 8)]
