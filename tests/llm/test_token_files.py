"""Token files give back the ids that the tokenizer makes."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedback_analytics.llm.entropy_coding import Table, decode_block, decode_from, encode_block
from feedback_analytics.llm.token_files import END, token_index


@pytest.mark.parametrize("n", [0, 1, 1023, 1025, 1_000_000])
def test_blocks(n):
    tokens = (np.random.default_rng(n).geometric(0.01, n) * 7).astype(np.uint32)
    table = Table.of(tokens) if n else Table(np.empty(0, np.uint32), np.empty(0, np.uint32))
    block = encode_block(tokens, *table.by_id())
    assert np.array_equal(decode_block(block, table, table.by_slot()), tokens)
    if n > 600_000:
        assert np.array_equal(decode_from(block, 1, table, table.by_slot()), tokens[512 * 1024 :])
        block.words = block.words[:-1] + bytes([block.words[-1] ^ 1])
        with pytest.raises(ValueError, match="checksum"):
            decode_block(block, table, table.by_slot())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_round_trip(odd_docs, odd_rows, no_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want, start = [], 0
    for doc_id, text, *_ in sorted(odd_rows, key=lambda row: row[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_index(odd_docs).collect())) == want
    assert token_index(no_docs).count() == 0
