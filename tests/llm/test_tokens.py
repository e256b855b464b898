import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from shelfcast.llm.byte_pairs import BytePairs, encode_texts
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def library(tokenizers_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counts_are_those_of_the_library(odd_docs, library, tokenizers_dir):
    found = count_tokens(odd_docs, os.path.join(tokenizers_dir, "byte_bpe_50k.json"), 1024).collect()
    rows = odd_docs.collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens, r.over_limit) for r in found) == sorted(
        (r.doc_id or 0, len((r.text or "").encode()), n := len(library(r.text)), n > 1024) for r in rows
    )


def test_ids_equal_tiktoken_and_decode_to_the_text(odd_docs, tokenizers_dir):
    import base64

    import tiktoken

    from shelfcast.llm.byte_pairs import WORDS

    path = os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    encoding = tiktoken.Encoding("test", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    found = {(r.doc_id, r.decoded_sha256): np.frombuffer(r.ids, "<u4").tolist() for r in encode_texts(odd_docs, path).collect()}
    for row in odd_docs.collect():
        text = row.text or ""
        assert found[row.doc_id, hashlib.sha256(text.encode()).hexdigest()] == encoding.encode_ordinary(text)


def test_long_words_fold_as_short_ones(tokenizers_dir):
    pairs = BytePairs(os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken"))
    for word in (b"internationalisation", b"aaaaaaaaaaaaaaaa", "übergröße".encode()):
        assert pairs.fold([word])[0].tolist() == pairs.fold_long(word).tolist()


def test_packing_places_every_token_once(odd_docs, library, tokenizers_dir):
    window = 256
    pieces = pack_documents(odd_docs, os.path.join(tokenizers_dir, "byte_bpe_50k.json"), window=window, shard=4).collect()
    sequences, wanted = defaultdict(list), defaultdict(int)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= window and at & (at - 1) == 0
    texts = {(r.doc_id, len(ids)): ids for r in odd_docs.collect() for ids in [np.array([*library(r.text), 1], "<u4")]}
    for p in pieces:
        ids = texts[p.doc_id, p.doc_tokens]
        assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
        wanted[p.doc_id] += p.length
    assert sum(wanted.values()) == sum(len(library(r.text)) + 1 for r in odd_docs.collect())


def test_no_documents(no_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    assert count_tokens(no_docs, path, 10).count() == 0
    assert pack_documents(no_docs, path).count() == 0
