import hashlib
import os
import random

import pytest
import tiktoken

from tarmac.llm.byte_pair import SPLIT_PATTERN, BytePairs, Prefixes, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def pairs():
    with open(PATH, "rb") as f:
        return BytePairs(f.read())


@pytest.fixture(scope="module")
def library(pairs):
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})


def test_ids_equal_those_of_the_library(pairs, library):
    rng = random.Random(1)
    for _ in range(500):
        text = "".join(rng.choice("ab cde \n\t  'sre123,.!éß漢😀 thing<|endoftext|>") for _ in range(rng.randrange(80)))
        assert pairs.encode(text) == library.encode_ordinary(text)
        assert pairs.decode(pairs.encode(text)) == text.encode()


def test_appends_and_edits_equal_a_fresh_encoding(pairs):
    rng = random.Random(2)
    for _ in range(100):
        data = bytes(rng.choice(b"abcdefghi the ing") for _ in range(rng.randrange(600)))
        begin = rng.randint(0, len(data))
        end, by = rng.randint(begin, len(data)), bytes(rng.choice(b"xyz ing") for _ in range(rng.randrange(9)))
        kept = Prefixes(pairs, data[:begin])
        kept.append(data[begin:])
        kept.replace(begin, end, by)
        assert kept.ids() == Prefixes(pairs, data[:begin] + by + data[end:]).ids()


def test_an_edit_near_the_start_leaves_the_end_alone(pairs):
    kept = Prefixes(pairs, b"the thing " * 2000)
    assert kept.replace(5, 6, b"x") < 1000


def test_encode_texts(spark, odd_documents, library):
    rows = encode_texts(odd_documents, PATH).collect()
    assert len(rows) == odd_documents.count()
    want = sorted(len(library.encode_ordinary(r.text or "")) for r in odd_documents.collect())
    assert sorted(r.n_tokens for r in rows) == want
    texts = {hashlib.sha256((r.text or "").encode()).hexdigest() for r in odd_documents.collect()}
    assert {r.decoded_sha256 for r in rows} == texts
    assert encode_texts(odd_documents.limit(0), PATH).count() == 0
