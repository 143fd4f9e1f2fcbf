"""Alignment of the two public tokenizers against a comparison of every pair of tokens."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm import token_alignment
from ledgerline.llm.token_alignment import Coders, align_tokens, byte_values, merge_runs, pack


@pytest.fixture(scope="module")
def models() -> tuple[str, bytes]:
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def spans(pieces: list[bytes]) -> list[tuple[int, int]]:
    ends = [sum(map(len, pieces[: k + 1])) for k in range(len(pieces))]
    return list(zip([0, *ends], ends))


def plain_alignment(docs: list[tuple], models: tuple[str, bytes]) -> list[tuple]:
    a, b, table = Tokenizer.from_str(models[0]), SentencePieceProcessor(model_proto=models[1]), byte_values()
    a.encode_special_tokens = True
    links, out = [], []
    for doc, text in docs:
        ids_a, ids_b = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        bytes_a = [bytes(table[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, b.id_to_piece(ids_b))]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            links.append(Counter())
            out.append((doc, 0, 0, 0, ""))
            continue
        at_a, at_b = spans(bytes_a), spans(bytes_b)
        links.append(Counter((i, j) for i, (s, e) in zip(ids_a, at_a) for j, (t, u) in zip(ids_b, at_b) if max(s, t) < min(e, u)))
        cuts = sorted({e for _, e in at_a} & {e for _, e in at_b})
        sides = lambda ids, at, low, high: ",".join(str(i) for i, (s, _) in zip(ids, at) if low <= s < high)
        groups = [f"{sides(ids_a, at_a, s, e)}|{sides(ids_b, at_b, s, e)}" for s, e in zip([0, *cuts], cuts)]
        out.append((doc, len(ids_a), len(ids_b), len(groups), sha256(";".join(groups).encode()).hexdigest()))
    held, best = Counter(pair for found in links for pair in found), Counter()
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    return [
        (doc, n_a, n_b, n_groups, sum(l.values()), sum(n for p, n in l.items() if held[p] == best[p[0]]), sum(n * held[p] for p, n in l.items()), digest)
        for (doc, n_a, n_b, n_groups, digest), l in zip(out, links)
    ]


def test_against_all_pairs_of_tokens(spark, models, monkeypatch):
    rng = random.Random(4)
    odd = [None, "", " ", "  two  spaces ", "tab\there\r\n\n next", "a▁b", "é̂ ½ Ⅷ 漢字かな 😀 \x00\x1e\x85", "<|endoftext|> <s> <0x41>", "don't we'll 12345 !!!", "a  b  c"]
    texts = odd + ["".join(rng.choice("the cat, sat\n on’é 12 ") for _ in range(rng.randrange(1, 90))) for _ in range(50)]
    docs = [(n % 57, text) for n, text in enumerate(texts)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)
    # the runs of seven blocks are merged in three passes
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    monkeypatch.setattr(token_alignment, "BLOCKS_PER_TASK", 3)
    order = lambda rows: sorted(map(tuple, rows))
    assert order(align_tokens(df, *models).collect()) == order(plain_alignment(docs, models))


def test_words_encoded_once_are_the_text_encoded_whole(models):
    rng, coders = random.Random(6), Coders(*models)
    signs = " \n\t\r\x0b\x0c\x1c\x1e\x85\u00a0\u2028\u3000'st12.,é漢aB"
    texts = ["".join(rng.choice(signs + "    ab") for _ in range(40)) for _ in range(500)] + ["", " ", "a ", "".join(token_alignment.MARKS)]
    for some in (texts[:503], texts, texts[:9]):
        first, second = coders.encode(pa.array([f" {t}" for t in some]))
        whole = [coders.a.tokenizer.encode(f" {t}", add_special_tokens=False).ids for t in some]
        assert first.counts.tolist() == [len(i) for i in whole] and first.ids.tolist() == [i for ids in whole for i in ids]
        # an empty text has no ids, but counts as the space before it here
        whole = [coders.b.model.encode(t) or [coders.b.space] for t in some]
        assert second.counts.tolist() == [len(i) for i in whole] and second.ids.tolist() == [i for ids in whole for i in ids]


def test_merged_runs_keep_every_count():
    rng = np.random.default_rng(1)
    runs, total = [], Counter()
    for size in (0, 1, 50, 400):
        pairs = np.unique(rng.integers(0, 500, size))
        counts = rng.integers(1, 9, len(pairs))
        total.update(dict(zip(pairs.tolist(), counts.tolist())))
        runs.append([pack(pairs[k : k + 7], counts[k : k + 7]) for k in range(0, len(pairs), 7)])
    merged = np.concatenate(list(merge_runs(runs)), axis=1)
    assert merged[0].tolist() == sorted(total) and dict(zip(*merged.tolist())) == total


def test_odd_rows_and_no_rows(odd_docs, no_docs, models):
    assert align_tokens(odd_docs, *models).count() == odd_docs.count()
    assert align_tokens(no_docs, *models).collect() == []
