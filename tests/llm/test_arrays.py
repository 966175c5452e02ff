import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm import arrays


@settings(deadline=None, database=None)
@given(st.lists(st.text("aB \n\x00é.", max_size=12), min_size=2, max_size=6))
def test_split_words_matches_regex_tokenization(texts):
    encoded = [text.encode() for text in texts]
    words = arrays.split_words(pa.array(encoded, pa.binary())[1:])
    tokens = words.vocabulary.take(words.ids).to_pylist()
    actual = [tokens[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])]
    assert actual == [re.findall(rb"\S+", text.lower()) for text in encoded[1:]]


def test_row_slices_cover_all_rows_and_isolate_oversized_text():
    sizes = [0, 600_000, 300_000, 3_000_000, 5, 0]
    slices = arrays.row_slices(pa.array([bytes(size) for size in sizes]))
    assert [(row_slice.start, row_slice.stop) for row_slice in slices] == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]
