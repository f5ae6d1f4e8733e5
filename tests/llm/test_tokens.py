"""Pre-tokens, BPE, the range coder and the token store."""

import os
import random
import tempfile
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from citespark.llm import bpe, token_store
from citespark.llm.range_coder import decode_block, encode_block

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = ["'", "'s", "'re", "'ll", "'v", "e", "t", " ", "  ", "\n", "\t", "Z", "é", "1", "٣", "!", "?", "😀", "　", "\xa0", "\x85", "\x1c", "漢", "ſ"]
# Made-up documents: null, empty, repeated and very long texts.
DOCS = [(3, "It's  a\n\n test 123!!"), (1, None), (2, ""), (9, "x'll 'tis <|endoftext|> \n"), (9, "x'll 'tis <|endoftext|> \n"), (7, "word é漢 " * 60_000)]


def library():
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(RANKS), special_tokens={})


def test_same_ids_as_the_library():
    rng = random.Random(5)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(14))) for _ in range(5000)]
    ids, ends = bpe.rank_encoder(bpe.read_ranks(RANKS)).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == library().encode_ordinary_batch(texts)


@pytest.mark.parametrize("n", [0, 1, 63, 64, 129, 30_000])
@pytest.mark.parametrize("size", [1, 2, 300, 50_257])
def test_coded_blocks_return_their_ids(n, size):
    ids = np.minimum(np.random.default_rng(n).geometric(3 / (size + 2), n), size) - 1
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_damaged_blocks_are_noticed():
    block = bytearray(encode_block(np.arange(5000) % 97))
    block[-40] ^= 1
    with pytest.raises(ValueError):
        decode_block(bytes(block))
    with pytest.raises(ValueError):
        decode_block(b"none" + bytes(block[4:]))


def test_documents_round_trip(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in DOCS], "doc_id long, text string, ids string")
    encoded = bpe.encode_documents(docs, RANKS)
    want = sorted((i, library().encode_ordinary(t or "")) for i, t in DOCS)
    assert sorted((r.doc_id, r.ids) for r in encoded.collect()) == want
    assert sorted((r.doc_id, bytes(r.data).decode()) for r in bpe.decode_documents(encoded, RANKS).collect()) == sorted((i, t or "") for i, t in DOCS)
    assert encoded.limit(0).count() == bpe.encoding_digests(docs.limit(0), RANKS).count() == 0


def test_store_keeps_order_and_sums(spark):
    path = tempfile.mkdtemp(prefix="tokens-") + "/store"
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").repartition(4)
    token_store.write_tokens(docs, path, TOKENIZER, end_id=2)
    plain = Tokenizer.from_file(TOKENIZER)
    plain.encode_special_tokens = True
    want, start = [], 0
    for i, text in sorted(DOCS, key=lambda d: d[0]):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_store.token_index(spark, path).collect())) == want
    assert {r.doc_id: len(r.ids) for r in token_store.read_tokens(spark, path).collect()} == {i: n for i, _, n, _ in want}
