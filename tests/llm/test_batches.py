import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from callworthy.llm.batches import (
    text_slices,
    rebatch_by_key,
    window_hashes,
    word_hashes,
)
from tests.llm.corpora import split_words

TEXTS = st.lists(st.text("ab\x00é \n", max_size=40), max_size=6)


def assert_one_to_one(values: list, hashes: list) -> None:
    assert (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_and_window_hashes_match_iff_inputs_are_equal(texts):
    words = [split_words(text) for text in texts]
    hashes = word_hashes(pa.array(["skipped", *texts]).slice(1))
    assert hashes.lengths.tolist() == list(map(len, words))
    assert_one_to_one([word for row in words for word in row], hashes.values.tolist())
    windows = [
        tuple(row[start : start + 3])
        for row in words
        if row
        for start in range(max(len(row) - 2, 1))
    ]
    assert_one_to_one(windows, window_hashes(hashes, 3).values.tolist())


def test_long_word_hashes_are_sensitive_to_byte_values_and_order():
    words = ["a" * position + "b" + "a" * (40 - position) for position in range(41)] + [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
    ]
    assert_one_to_one(words, word_hashes(pa.array([" ".join(words)])).values.tolist())


def test_text_slices_preserve_all_rows_in_order():
    texts = ["x" * n for n in (0, 5, 900, 3, 0, 400, 400, 1)]
    slices = list(text_slices([pa.record_batch({"text": texts})], 300))
    assert (
        len(slices) > 2
        and [text for batch in slices for text in batch["text"].to_pylist()] == texts
    )


def test_rebatch_by_key_does_not_split_groups_across_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2, 2], [2, 3], [4, 4])
    ]
    assert [table["key"].to_pylist() for table in rebatch_by_key(batches, "key")] == [
        [1, 1],
        [2, 2, 2, 2],
        [3, 4, 4],
    ]
