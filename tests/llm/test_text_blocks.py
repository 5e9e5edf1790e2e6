"""Test that tokenization results do not depend on text block boundaries."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from talkmart.llm.text_blocks import NON_WHITESPACE, Words, iter_blocks
from tests.llm import corpus


@pytest.mark.parametrize("block_bytes", [1, 300, 10**9])
def test_tokenization_is_independent_of_block_size(block_bytes):
    texts = [text for _, text in corpus.EDGE_CASE_ROWS]
    processed_texts = []
    for rows, block in iter_blocks(pa.array(["Cut off", *texts])[1:], block_bytes):
        words = (
            Words.of(pc.ascii_lower(block), NON_WHITESPACE)
            .spellings()
            .cast(pa.string())
        )
        expected = [
            word
            for text in texts[rows]
            for word in corpus.whitespace_separated_words(text)
        ]
        assert words.to_pylist() == expected
        processed_texts += texts[rows]
    assert processed_texts == texts
