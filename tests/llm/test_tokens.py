import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from supportlens.llm import tokens
from supportlens.llm.tokens import decode_ids, encode_pieces, encode_texts, halves, join_pieces, load_tokenizer

from .helpers import ODD_TEXTS, docs, random_texts


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def file(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def test_round_trip_equals_the_tokenizer(spark, file):
    tokenizer = load_tokenizer(file)
    texts = [*ODD_TEXTS, *random_texts(50), "It's 12.5 km,<|endoftext|>she'll say… ", "e\u0301 İstanbul ΣΑΣ\x85 \x1c."]
    rows = decode_ids(encode_texts(docs(spark, texts), file), file).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == want
        assert row["decoded"] == tokenizer.decode(want, skip_special_tokens=False)


def test_joined_pieces_equal_the_whole(file):
    """Made-up runs of few characters, where merges depend on far neighbours."""
    tokenizer, rng = load_tokenizer(file), random.Random(3)
    for k in range(600):
        alphabet = rng.choice(["theanig", "ab", "a", "é日本aeI", "a1.'s'", "'st.-!", "한국어가", "e\u0301a", "-=_", "the ani\n", " a", " \n\t.1", "\U00010410½… "])
        text = "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 500)))
        want = tokenizer.encode(text, add_special_tokens=False).ids
        pieces = halves(text, size=20 + k % 60)
        assert join_pieces(tokenizer, pieces, encode_pieces(tokenizer, pieces)).tolist() == want, text


def test_long_documents_are_joined_from_pieces(file, data_root, monkeypatch):
    joins, join = [], tokens.join_encoded
    monkeypatch.setattr(tokens, "join_encoded", lambda *given: joins.append(given[-1]) or join(*given))
    table = pq.read_table(f"{data_root}/sf0.1/documents.parquet", columns=["text"])["text"].to_pylist()
    texts = [text for text in table if text and len(text) > tokens.PIECE]
    texts += ["theanig" * 9_000, "a bé\t" * 20_000, "zq\U00010410xj " * 5_000, " " * 40_000, f"{'word ' * 9_000}{'x' * 9_000}"]
    encoder, tokenizer = tokens.TextEncoder(file), load_tokenizer(file)
    for text, ids in zip(texts, encoder.encode([text.encode() for text in texts]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(joins) >= len(texts) > 0


def test_an_empty_table_gives_no_rows(spark, file):
    encoded = encode_texts(docs(spark, ["a"]).where("false"), file)
    assert decode_ids(encoded, file).collect() == []
