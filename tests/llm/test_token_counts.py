"""Token counts and ids against the tokenizer libraries themselves."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedsmith.llm.subwords import ByteLevelIds, PieceCounts, tokenizer_file
from feedsmith.llm.token_counts import count_tokens, longest_prefix

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

ODD_TEXTS = [
    "", " ", "  ", "a", " a", "a ", "a  ", "  a  b \n\n c", "a\n b", "a \nb\n  c", "\t\t x", "a▁b ▁ c",
    "don't I'll we　you", "x<|endoftext|> y", "<s> </s>", "é é \U0001f600", "a\x1c b\x85 c", "1234 567,89",
]
texts = st.text(alphabet=st.sampled_from(list("ab \n\t'sT1.,▁ 　é<|>")), max_size=30)


@pytest.fixture(scope="module")
def pieces():
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    return PieceCounts(path), SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def byte_level():
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    return ByteLevelIds(path), Tokenizer.from_file(path)


@settings(max_examples=400, deadline=None)
@given(text=texts)
def test_counts_equal_the_library(pieces, text):
    counts, model = pieces
    assert counts.total(text) == len(model.encode(text))


@settings(max_examples=400, deadline=None)
@given(text=texts)
def test_ids_equal_the_library(byte_level, text):
    ids, tokenizer = byte_level
    assert np.frombuffer(ids.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_odd_texts(pieces, byte_level, text):
    test_counts_equal_the_library.hypothesis.inner_test(pieces, text)
    test_ids_equal_the_library.hypothesis.inner_test(byte_level, text)


@settings(max_examples=400, deadline=None)
@given(text=texts | st.text(max_size=20) | st.text(alphabet="internatiol", max_size=30))
def test_counts_of_all_prefixes_equal_the_library(pieces, text):
    counts, model = pieces
    assert counts.running(text).tolist() == [len(model.encode(text[:k])) for k in range(len(text) + 1)]


@pytest.mark.parametrize("text", [
    "The quick  brown fox\njumps over the lazy dog again and again ",
    "internationalisation\tand\nunbelievable" * 3,
    "東京都は日本の首都であり、世界最大級の都市です。" * 3,
])
def test_prefix_counts_answer_budgets(pieces, text):
    counts, model = pieces
    running = counts.running(text)
    totals = [len(model.encode(text[:k])) for k in range(len(text) + 1)]
    assert running.tolist() == totals
    for budget in range(totals[-1] + 2):
        assert longest_prefix(running, budget) == max(k for k, total in enumerate(totals) if total <= budget)


def test_long_text_without_spaces_has_a_fitting_prefix(spark, pieces):
    text = "東京都は日本の首都です。\n" * 900
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).first()
    assert row.n_tokens == len(pieces[1].encode(text)) > 4096
    assert len(pieces[1].encode(text[: row.fitting_chars])) <= 4096 < len(pieces[1].encode(text[: row.fitting_chars + 1]))


def test_rows_of_every_kind(spark, pieces):
    rows = [(1, None, 5), (2, "", 5), (3, "a b", 5), (3, "a b", 5), (None, "a", None), (4, "word " * 30_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = count_tokens(docs, tokenizer_file("piece_bpe_32k.model"), with_prefixes=True).collect()
    assert len(found) == len(rows)
    for row, (doc_id, text, _) in zip(found, rows):
        assert row.doc_id == doc_id
        assert row.n_bytes == len((text or "").encode())
        assert row.n_tokens == len(pieces[1].encode(text or ""))
        assert row.n_tokens == (row.prefix_tokens[-1] if row.prefix_tokens else 0)
    assert count_tokens(docs.limit(0), tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_new_words_of_a_text_are_encoded_together(monkeypatch):
    counts = PieceCounts(tokenizer_file("piece_bpe_32k.model"))
    text = "internationalisation internationally international interns intern " * 3 + "東京都 internet"
    expected, calls, encode = len(counts._model.encode(text)), [], counts._model.encode
    monkeypatch.setattr(counts._model, "encode", lambda *args, **options: calls.append(args) or encode(*args, **options))
    assert counts.total(text) == expected and len(calls) == 1
    assert counts.total(text + " intern") == expected + counts.total("intern") and len(calls) <= 3


def test_words_share_the_counts_of_their_pairs_of_tokens(monkeypatch, pieces):
    counts, model = PieceCounts(tokenizer_file("piece_bpe_32k.model")), pieces[1]
    words = [a + b + c for a in ("", "un", "re", "over", "dis", "inter") for b in (
        "work", "play", "nation", "count", "order", "Straße\n", "Êtat", "port"
    ) for c in ("", "s", "ed", "ing", "able", "al", "ally", "er", "\n\nThe")]
    passes, extended = [], counts._extended
    monkeypatch.setattr(counts, "_extended", lambda *args: passes.append(args) or extended(*args))
    running = counts.running(" ".join(words))
    assert len(passes) < len(words)
    end = 0
    for word in words:
        before, end = end, end + len(word)
        grown = [int(count) - int(running[before - 1] if before else 0) for count in running[before + 1 : end + 1]]
        assert grown == [len(model.encode(word[:k])) for k in range(1, len(word) + 1)]
        end += 1
