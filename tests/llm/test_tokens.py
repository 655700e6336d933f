"""Tokenizing, packing and token files: equal to the public libraries, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import tiktoken
import tokenizers

from skyledger.llm.packing import first_fit, pack, pack_documents
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.llm.tokenizers_io import PIECES, ranked, read_file
from skyledger.llm.transducer import decode_stream, encode_documents, token_bytes
from skyledger.session import new_workspace

TEXTS = [
    None, "", " ", "  a   b \n\n c ", "Don't we'LL 's", "naïve Größe ÉTÉ ﬁ", "日本語 テスト 🎉👩‍🚀", "<|endoftext|> x", "ΣΑΣ İI",
    "x" * 5000, "á é", "1234567 ½ ²", "tab\tand\rreturn\x1c\x85", "***--- __init__", "word " * 3000,
]


def _docs(make_docs):
    return make_docs([*enumerate(TEXTS), (3, "same id"), (None, "none")])


def _rows(make_docs):
    return [(r.doc_id, r.text or "") for r in _docs(make_docs).collect()]


def test_transducer_equals_library(make_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=PIECES, mergeable_ranks=ranked(read_file(path)), special_tokens={})
    found = sorted((str(r.id), r.decoded, np.frombuffer(r.ids, "<u4").tolist()) for r in encode_documents(_docs(make_docs), path).collect())
    assert found == sorted((str(i), t, library.encode_ordinary(t)) for i, t in _rows(make_docs))


def test_decoding_in_chunks_that_cut_characters(tokenizer_dir):
    ranks = read_file(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
    ids = [ranked(ranks)[bytes([b])] for b in "é🎉 x".encode()]
    assert "".join(decode_stream([np.array([k], "<u4").tobytes() for k in ids], token_bytes(ranks))) == "é🎉 x"


def test_token_files_round_trip(spark, make_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    library.encode_special_tokens = True
    files = write_token_files(spark, _docs(make_docs), path, new_workspace(spark, "tokens"))
    found = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.id for r in found] == sorted((i for i, _ in _rows(make_docs)), key=lambda i: (i is not None, i))
    want = sorted((str(i), [*library.encode(t, add_special_tokens=False).ids, 1]) for i, t in _rows(make_docs))
    assert sorted((str(r.id), np.frombuffer(r.ids, "<u4").tolist()) for r in found) == want
    assert [r.start for r in found] == np.cumsum([0, *(len(r.ids) // 4 for r in found)])[:-1].tolist()


def test_packing_keeps_every_token_once(make_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    library.encode_special_tokens = True
    pieces = pack_documents(_docs(make_docs), path, capacity=256).collect()
    whole = sorted([*library.encode(t, add_special_tokens=False).ids, 1] for i, t in _rows(make_docs) if i != 3)
    docs = {}
    for p in sorted(pieces, key=lambda p: p.start):
        if p.id != 3:
            docs.setdefault(p.id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
    assert sorted(docs.values()) == whole
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert sequences.get(p.sequence_id, 0) == p.offset
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 256


def test_first_fit_is_the_first_bin_with_room():
    rng = random.Random(2)
    sizes = sorted((rng.randint(1, 100) for _ in range(500)), reverse=True)
    room, want = [100] * 500, []
    for size in sizes:
        want.append(next(k for k, r in enumerate(room) if r >= size))
        room[want[-1]] -= size
    assert first_fit(sizes, 100) == want


def test_packing_pads_little():
    rng = random.Random(3)
    lengths = [int(rng.lognormvariate(5, 1.5)) + 1 for _ in range(2000)]
    used = [sum(size for _, _, size in s) for s in pack(lengths, 2048)]
    padding = sum(2048 - u for u in used if u & (u - 1))
    assert sum(used) == sum(lengths) and padding < 0.01 * sum(lengths)
