"""Byte-level BPE and token attribution against the tiktoken library and plain rules."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from insolelab.llm import byte_bpe, token_attribution

RANKS = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
LIBRARY = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=RANKS, special_tokens={})
BPE = byte_bpe.ByteBpe(RANKS)
TEXTS = ["", None, " ", "Hello world's  end \n\n x", "naïve Straße 12345 ½ 漢字 🎉🎉", "a" * 3000, " \t\r\n" * 50, "<|endoftext|>", "é\nü\n"]


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60))
def test_encodes_like_the_library(text):
    ids = BPE.encode(text)
    assert ids.tolist() == LIBRARY.encode_ordinary(text)
    assert BPE.decode(ids) == text.encode()


@settings(max_examples=200, deadline=None)
@given(st.binary(max_size=30), st.binary(max_size=10), st.integers(0, 30), st.integers(0, 30))
def test_appends_and_edits_equal_a_new_encoding(piece, more, a, b):
    table = byte_bpe.PrefixTokens(BPE, piece)
    assert table.tokens() == BPE.merged(piece)
    table.append(more)
    assert table.tokens() == BPE.merged(piece + more)
    at, end = sorted((min(a, len(table.piece)), min(b, len(table.piece))))
    edited = table.piece[:at] + more + table.piece[end:]
    table.replace(at, end, more)
    assert (table.piece, table.tokens()) == (edited, BPE.merged(edited))


def test_edited_texts_equal_a_new_encoding():
    pick = random.Random(1)
    letters = ["a", "b", " ", "  ", "'s", "'", "1", "\n", ".", "é", "ll", "I'll"]
    for _ in range(1500):
        text = "".join(pick.choice(letters) for _ in range(pick.randrange(25)))
        at = pick.randrange(len(text) + 1)
        end, new = pick.randrange(at, len(text) + 1), "".join(pick.choice(letters) for _ in range(pick.randrange(4)))
        edited = byte_bpe.edit_text(BPE, byte_bpe.encode_text(BPE, text), at, end, new)
        assert edited == byte_bpe.encode_text(BPE, text[:at] + new + text[end:]), (text, at, end, new)


def frame(spark):
    return spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int, ids string")


def test_encoded_documents(spark):
    rows = {r.doc_id: r for r in byte_bpe.encode_documents(spark, frame(spark), with_ids=True).collect()}
    for k, text in enumerate(TEXTS):
        ids = LIBRARY.encode_ordinary(text or "")
        assert (rows[k].n_tokens, rows[k].ids) == (len(ids), ids)
        assert rows[k].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[k].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.encode_documents(spark, frame(spark).where("false")).count() == 0


def plain_attribution(text):
    """Each token counts for the line with most of its characters, the first of equals."""
    owner = np.cumsum([0] + [c == "\n" for c in text])[:-1]
    counts, at, raw = [0] * (owner[-1] + 1), 0, text.encode()
    for token in LIBRARY.encode_ordinary(text):
        size = len(LIBRARY.decode_single_token_bytes(token))
        first = len(raw[: at + 1].decode(errors="ignore")) if raw[at] < 0x80 else None
        begin = sum((b & 0xC0) != 0x80 for b in raw[: at + 1]) - 1
        end = sum((b & 0xC0) != 0x80 for b in raw[: at + size])
        assert first is None or first == begin + 1
        held = [sum(owner[begin:end] == line) for line in range(len(counts))]
        counts[held.index(max(held))] += 1
        at += size
    return counts


@pytest.mark.parametrize("text", [t for t in TEXTS if t and len(t) < 1000] + ["a\n\n\nb\n\n\n\n", "x\n    y\n  \n"])
def test_attribution_matches_plain_rule(text):
    lengths = np.array([len(LIBRARY.decode_single_token_bytes(t)) for t in LIBRARY.encode_ordinary(text)])
    spans = token_attribution.character_spans(text.encode(), lengths)
    assert token_attribution.allocate(*spans, token_attribution.section_borders(text)).tolist() == plain_attribution(text)


def test_sections_add_up_to_the_document(spark):
    rows = token_attribution.section_tokens(spark, frame(spark)).collect()
    for k, text in enumerate(TEXTS):
        own = [r for r in rows if r.doc_id == k]
        assert sum(r.n_tokens for r in own) == own[0].doc_tokens == len(LIBRARY.encode_ordinary(text or ""))
        assert sum(r.n_chars for r in own) == len(text or "")
    assert token_attribution.section_tokens(spark, frame(spark).where("false")).count() == 0
