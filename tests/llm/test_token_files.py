"""Token files: what is read back is what the tokenizer gives."""

import zlib

import numpy as np
import pyarrow as pa

from ledgerline.llm.token_files import _Coder, read_tokens, token_index, write_tokens

END = 2


def test_round_trip(spark, odd_docs, tokenizer, tmp_path):
    for name, word_by_word in (("texts", False), ("words", True)):
        folder = str(tmp_path / name)
        write_tokens(odd_docs, folder, tokenizer.to_str(), END, word_by_word)
        rows = odd_docs.select("doc_id", "text").orderBy("doc_id").collect()
        want = [(r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids + [END]) for r in rows]
        assert [(r.doc_id, r.ids) for r in read_tokens(spark, folder).orderBy("doc_id").collect()] == want
        start = 0
        for r, (doc, ids) in zip(token_index(spark, folder).orderBy("doc_id", "start").collect(), want, strict=True):
            assert (r.doc_id, r.start, r.n_tokens) == (doc, start, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
            start += len(ids)


def test_lookups_reach_the_scan(spark, odd_docs, tokenizer, tmp_path):
    folder = str(tmp_path / "tokens")
    write_tokens(odd_docs, folder, tokenizer.to_str(), END)
    found = read_tokens(spark, folder).where("doc_id = 4")
    assert "EqualTo(doc_id,4)" in found._jdf.queryExecution().toString()
    assert [r.ids for r in found.collect()] == [[0, END]]


def test_empty_table(spark, no_docs, tokenizer, tmp_path):
    folder = str(tmp_path / "tokens")
    write_tokens(no_docs, folder, tokenizer.to_str(), END)
    assert token_index(spark, folder).count() == 0


def test_a_worker_remembers_words_in_little_memory(tokenizer):
    coder = _Coder(tokenizer.to_str())
    for first in range(0, 1_500_000, 300_000):
        words = [f"w{k}" for k in range(first, first + 300_000)]
        ids, counts = coder.words(pa.array(words))
        ends = np.cumsum(counts)
        # the last ones are beyond what is remembered
        for k in (0, 7, 299_999):
            assert ids[ends[k] - counts[k] : ends[k]].tolist() == tokenizer.encode(words[k], add_special_tokens=False).ids
    held = sum(a.nbytes for a in (coder.hashes, coder.places, coder.ids, coder.counts))
    assert held < 32 << 20, held >> 20
