"""Token files and packing, by exact round trips."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hirelens.llm import packing, token_files
from hirelens.llm.tokens import encoder


def expected_ids(docs, path: str) -> Counter:
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    return Counter((r.doc_id, (*library.encode(r.text or "", add_special_tokens=False).ids, 1)) for r in docs.collect())


def ids_of(data: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(data, "<u4").tolist())


def test_words_have_the_ids_of_whole_texts(tokenizer):
    texts = ["", None, "a\x1cb É́x", "ΑΣ ΑΣ.  x y", "<|endoftext|> it's 12,3..", "İstanbul K ́a", "x" * 5000, "x\x0by\x85z"]
    library = Tokenizer.from_file(tokenizer)
    library.encode_special_tokens = True
    ids, bounds = encoder(tokenizer).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5], [0, 1, 7, 7, 10**12], list(range(0, 90_000, 7))])
def test_elias_fano_selects_every_number(values):
    array = np.array(values, np.int64)
    made = token_files.EliasFano.encode(array)
    read = token_files.EliasFano.read(*made.parts())
    assert read.select(np.arange(len(array))).tolist() == values


def test_token_files_give_back_all_documents(spark, odd_docs, tokenizer):
    rows = token_files.read(spark, token_files.write(odd_docs, tokenizer)).collect()
    assert Counter((r.doc_id, ids_of(r.ids)) for r in rows) == expected_ids(odd_docs, tokenizer)
    rows.sort(key=lambda r: r.start)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in rows), key=lambda x: (x is not None, x))
    assert token_files.read(spark, token_files.write(odd_docs.limit(0), tokenizer)).count() == 0


def test_packing_places_every_token_once(spark, odd_docs, tokenizer):
    pieces = packing.packed(odd_docs, tokenizer, window=256, open_windows=2).collect()
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for own in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(own))])
        assert [offset for offset, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 256
    placed = Counter((p.doc_id, p.start, ids_of(p.ids)) for p in pieces)
    assert placed == Counter((d, a, ids[a: a + 256]) for (d, ids), n in expected_ids(odd_docs, tokenizer).items() for _ in range(n) for a in range(0, len(ids), 256))
    assert packing.packed(odd_docs.limit(0), tokenizer).count() == 0
