"""Exact round trips of the token codecs against the libraries themselves."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeloom.llm import sentencepiece_codec, simple8b, token_files

#: Made up for the tests: white space, markers and special-token strings in odd places.
ODD_TEXTS = [
    None, "", " ", "  ", "a ", " a", "a  b   c  ", "\n\n a\n b", "x\x1c y\x85z", "a▁ b ▁▁c▁", "😀 é́ <s> </s> <unk> <0x41>",
    "<|endoftext|> a<|endoftext|>", "see <|endoftext|> here  <|endoftext|>\n1<|endoftext|><|endoftext", "\t\t x\r\n", "don't  won't 123 4567 !!!", "\x00a \x00", " " * 40 + "x" + " " * 100, "ñ" * 3000, "same", "same",
]


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 60_000), max_size=3000))
@settings(max_examples=50, deadline=None)
def test_simple8b_round_trip(values):
    values = np.array(values, np.uint64)
    words, blocks, escapes = simple8b.encode(values)
    assert (simple8b.decode(words, escapes) == values).all()
    for i, start in enumerate(blocks):
        end = blocks[i + 1] if i + 1 < len(blocks) else len(words)
        block = values[i * simple8b.BLOCK : (i + 1) * simple8b.BLOCK]
        assert (simple8b.decode(words[start:end], escapes) == block).all()


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = np.random.default_rng(1)
    drawn = ["".join(rng.choice(list(" \n\tab1é▁!'　\xa0\x1c😀"), 30)) for _ in range(500)]
    texts = ODD_TEXTS + drawn + ["word " * 300_000]
    return texts, spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


def test_sentencepiece_equals_library(odd_docs):
    import sentencepiece

    texts, docs = odd_docs
    model = sentencepiece_codec.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = {r.doc_id: r for r in sentencepiece_codec.encode_decode(docs, model).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert list(rows[i].token_ids) == ids, repr(text)[:80]
        assert rows[i].decoded_text == library.decode(ids)


def test_token_files_equal_library(spark, odd_docs, tmp_path):
    from tokenizers import Tokenizer

    texts, docs = odd_docs
    definition = token_files.read_tokenizer()
    library = Tokenizer.from_str(definition)
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs, definition, path)
    rows = {r.doc_id: r for r in token_files.read_index(spark, path).collect()}
    before = 0
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (rows[i].start, rows[i].n_tokens) == (before, len(ids)), repr(text)[:80]
        assert rows[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        before += len(ids)


def test_empty_tables_and_clashing_names(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string, token_ids string")
    assert sentencepiece_codec.encode_decode(none, sentencepiece_codec.read_model()).count() == 0
    token_files.write_token_files(none, token_files.read_tokenizer(), str(tmp_path / "none"))
    assert token_files.read_index(spark, str(tmp_path / "none")).count() == 0
    one = spark.createDataFrame([(1, "a b", "old")], "doc_id long, text string, token_ids string")
    assert len(sentencepiece_codec.encode_decode(one, sentencepiece_codec.read_model()).first().token_ids) == 2


def test_repeated_and_null_ids(spark, tmp_path):
    docs = spark.createDataFrame([(None, "n"), (3, "b"), (3, "a"), (3, "a"), (1, None)], "doc_id long, text string")
    token_files.write_token_files(docs, token_files.read_tokenizer(), str(tmp_path / "ids"))
    rows = token_files.read_index(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 3, 3, 3]
    assert [r.n_tokens for r in rows] == [2, 1, 2, 2, 2]
