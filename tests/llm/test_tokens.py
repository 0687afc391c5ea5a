"""Ids from remembered words equal the tokenizer's own over whole texts."""

import json
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from benefactor.llm.tokens import WordEncoder, read_tokenizer

END = 7


@pytest.fixture(scope="module")
def both():
    contents = read_tokenizer()
    return Tokenizer.from_str(contents), WordEncoder(contents)


def ids_of(encoder, texts):
    rows = []
    for ids, offsets in encoder.encode(pa.array(texts, pa.string()), END):
        rows += [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
    return rows


def expected(tokenizer, texts):
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [END] for t in texts]


def test_odd_texts(both):
    tokenizer, encoder = both
    texts = [
        None, "", "  \n", "It's 42.5 km, ISN'T it?!", "É×É÷é naïve ÀÉÎ", "é ́x a b   c\x1fd\x85e",
        "<|endoftext|> <|ENDOFTEXT|>x", "日本語 text – “quoted”", "a_b__c", "İI ΑΣ Σ", "x" * 5000, "12'3 'll'll", "~| | a|b",
    ]
    assert ids_of(encoder, texts) == expected(tokenizer, texts)


def test_a_tokenizer_that_keeps_case_or_spaces_gets_whole_texts(both):
    tokenizer, _ = both
    kept = json.loads(tokenizer.to_str())
    kept["normalizer"] = None
    other = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "Paris paris", " two  spaces ", "42 It's", "x " * 400_000, "ÉTÉ"]
    assert both[1].by_words
    for contents in (json.dumps(kept), read_tokenizer(other)):
        encoder = WordEncoder(contents)
        assert not encoder.by_words
        assert ids_of(encoder, texts) == expected(Tokenizer.from_str(contents), texts)


ALPHABET = st.sampled_from(list("aAzZ0 9\n\t.,'<|>_-sStT") + ["é", "É", "×", "ß", "́", " ", "–", "中", "'ll ", "Σ"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(ALPHABET, max_size=25).map("".join), max_size=5))
def test_any_texts(both, texts):
    tokenizer, encoder = both
    assert ids_of(encoder, texts) == expected(tokenizer, texts)
