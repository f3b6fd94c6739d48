"""Validate token counting, encoding and decoding against the tokenizers library."""

import json
import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parcelwatch.llm import token_counts
from parcelwatch.llm.encoding import Decoder, Encoder, build_lexicon, decode, encode
from parcelwatch.llm.lexicon import Lexicon, compile_lexicon
from parcelwatch.llm.vocabulary import DEFAULT_TOKENIZER, load_vocabulary
from tests.compare import assert_same_rows
from tests.llm.corpora import make_df, edge_case_rows, random_text

EDGE_CASE_STRINGS = [
    *"aAsStrelLvmd''  \n.,!19²½İΣßẞ́̈  \x1c\x85\x00中😀가",
    "'ll",
    "a" * 60,
]
SPECIAL_TOKEN_STRINGS = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_STRINGS + SPECIAL_TOKEN_STRINGS)
    | st.characters(codec="utf-8"),
    max_size=20,
).map("".join)


@cache
def tools(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    vocabulary = load_vocabulary(path)
    return (
        Tokenizer.from_file(path),
        token_counts.TokenCounter(vocabulary),
        Encoder(vocabulary),
        Decoder(vocabulary),
    )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=200)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_count_encode_and_decode_match_reference_tokenizer(name, texts):
    reference, counter, encoder, decoder = tools(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert counter.count(pa.array(texts)).tolist() == list(map(len, expected))
    assert decoder.decode(ids).to_pylist() == [
        reference.decode(seq, skip_special_tokens=False) for seq in expected
    ]


def test_word_cache_eviction_does_not_change_counts(vocabulary, tokenizer, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 10)
    counter = token_counts.TokenCounter(vocabulary)
    for text in (random_text(200, seed % 3) for seed in range(7)):
        assert counter.count(pa.array([text]))[0] == len(tokenizer.encode(text).ids)


def test_edge_case_rows_are_counted_encoded_and_decoded(
    documents, vocabulary, tokenizer
):
    rows = [*edge_case_rows(), (1, "one<|endoftext|>two")]
    docs = documents(rows, "n_tokens", "ids", "decoded", "word")
    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    counts = token_counts.count_tokens(docs, vocabulary).select(
        "doc_id", "n_tokens", "word"
    )
    assert_same_rows(
        counts.collect(), [(row[0], len(seq), "extra") for row, seq in zip(rows, ids)]
    )

    expected = [
        (row[0], seq, tokenizer.decode(seq, skip_special_tokens=False))
        for row, seq in zip(rows, ids)
    ]
    for lexicon_size in (0, 500):
        encoded = encode(
            docs, vocabulary, build_lexicon(docs, vocabulary, lexicon_size)
        )
        assert_same_rows(
            decode(encoded, vocabulary).select("doc_id", "ids", "decoded").collect(),
            expected,
        )


def test_invalid_utf8_counts_as_replacement_character(spark, vocabulary, tokenizer):
    docs = spark.sql("SELECT string(X'6F6BFF') AS text")  # Intentionally invalid UTF-8.
    (count,) = token_counts.count_tokens(docs, vocabulary).drop("text").first()
    assert count == len(tokenizer.encode("ok\ufffd").ids)


def test_empty_tables(documents, vocabulary):
    assert token_counts.count_tokens(documents([]), vocabulary).collect() == []
    assert decode(encode(documents([]), vocabulary), vocabulary).collect() == []


def test_byte_level_tokenizer_round_trip_is_lossless(documents):
    vocabulary = load_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    docs = documents([(1, "Two  Spaces\tand 😀\n"), (2, random_text(300, 2))])
    assert (
        decode(encode(docs, vocabulary), vocabulary).filter("decoded = text").count()
        == 2
    )


def test_null_and_unknown_ids_are_skipped(spark, vocabulary):
    df = make_df(spark, [(None,), ([],), ([0, None, -5, 10**9, 1],)], "ids array<int>")
    assert sorted(row.decoded for row in decode(df, vocabulary).collect()) == [
        "",
        "",
        '! "',
    ]


def test_lexicon_contains_most_frequent_words(
    documents, vocabulary, tokenizer, tmp_path
):
    path = build_lexicon(
        documents([(1, "Zorbing zorbing zorbing b a a c")]),
        vocabulary,
        3,
        str(tmp_path),
    )
    in_lexicon, ids = Lexicon(path).look_up(
        pa.array([b"zorb", b"zorbing", b"zorbings", b"b", b"a"])
    )
    assert in_lexicon.tolist() == [False, True, False, False, True]
    assert ids.to_pylist() == [tokenizer.encode(word).ids for word in ("zorbing", "a")]


def test_transducer_shares_suffixes_and_emits_outputs_early(tmp_path):
    entries = {
        b"walking": [1, 9],
        b"talking": [2, 9],
        b"walked": [1, 8],
        b"talked": [2, 8],
    }
    (tmp_path / "words").write_bytes(compile_lexicon(entries))
    lexicon = Lexicon(str(tmp_path / "words"))
    assert lexicon.look_up(pa.array(list(entries)))[1].to_pylist() == list(
        entries.values()
    )
    assert lexicon.n_arcs == len(["w", "t", *"alk", *"ing", *"ed", "end of word"])


def test_rejects_tokenizer_with_bpe_dropout(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_bytes()
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        load_vocabulary(str(tmp_path / "random.json"))
