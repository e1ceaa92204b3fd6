"""Alignment of two tokenizers against plain loops over all tokens, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from rosterline.llm import token_alignment


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def brute_groups(text: str | None, encoders) -> list[tuple[list[int], list[int]]]:
    """Ids of both sides between the byte offsets at which tokens of both end."""
    if not text:
        return []
    sides = []
    for encode, token_bytes in encoders:
        ids = encode(text)
        if b"".join(map(token_bytes, ids)) != (" " + text).encode():
            return []
        sides.append((ids, [sum(len(token_bytes(n)) for n in ids[: i + 1]) for i in range(len(ids))]))
    (a, a_ends), (b, b_ends) = sides
    groups, start = [], 0
    for end in sorted(set(a_ends) & set(b_ends)):
        groups.append(([n for n, e in zip(a, a_ends, strict=True) if start < e <= end], [n for n, e in zip(b, b_ends, strict=True) if start < e <= end]))
        start = end
    return groups


@pytest.mark.parametrize("run_pairs", [200, 1 << 20])
def test_alignment_equals_plain_loops(spark, monkeypatch, paths, run_pairs):
    import sentencepiece
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_alignment, "RUN_PAIRS", run_pairs)
    byte_level, pieces = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    byte_level.encode_special_tokens = True
    letters = token_alignment._byte_letters()
    piece = lambda n: bytes([int(pieces.id_to_piece(n)[3:5], 16)]) if pieces.is_byte(n) else pieces.id_to_piece(n).replace("▁", " ").encode()
    encoders = [(lambda text: byte_level.encode(" " + text, add_special_tokens=False).ids, lambda n: bytes(letters[c] for c in byte_level.id_to_token(n))),
                (pieces.encode, piece)]
    draw = random.Random(6)
    words = ["the", "The", "naïve", "Straße", "12345", "it's", "<|endoftext|>", "</s>", "\n\n", "  ", "été", "日本語", "🙂", "_x_", "don't", "====", "\t"]
    texts = [None, "", " ", "▁ is not a space", "a" * 700, "=" * 900, "　​\x00 ½ ıİ", "the the the"] + ["same text"] * 30
    texts += [" ".join(draw.choices(words, k=draw.randint(1, 40))) for _ in range(40)]
    docs = spark.createDataFrame([(None if n == 9 else n // 2, text, 1) for n, text in enumerate(texts)], "doc_id long, text string, run int").repartition(3)
    grouped = [(row.doc_id, brute_groups(row.text, encoders)) for row in docs.collect()]
    documents = Counter(pair for _, groups in grouped for pair in {(a, b) for a_ids, b_ids in groups for a in a_ids for b in b_ids})
    highest: dict = defaultdict(int)
    for (a, _), count in documents.items():
        highest[a] = max(highest[a], count)
    expected = []
    for doc_id, groups in grouped:
        links = [(a, b) for a_ids, b_ids in groups for a in a_ids for b in b_ids]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        expected.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                         sum(documents[pair] == highest[pair[0]] for pair in links), sum(documents[pair] for pair in links),
                         hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    found = token_alignment.align_tokenizers(docs, *paths, radixes=16).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_no_documents(spark, paths):
    assert token_alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *paths).isEmpty()
