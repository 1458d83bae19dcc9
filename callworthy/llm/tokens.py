"""Batch tokenization that encodes each distinct word once and matches the ``tokenizers`` output exactly."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from callworthy.functions.matrices import to_vector
from callworthy.llm.batches import Ragged

CACHE_BYTES = 16 * 2**20

_BYTES = np.arange(256)
# Lead bytes of all non-ASCII whitespace and of special tokens, which the tokenizer treats as ending the preceding text.
_POSSIBLE_SEPARATOR_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3, ord("<"))
_IS_VISIBLE_LEAD_BYTE = (_BYTES > 0x20) & ~np.isin(
    _BYTES, _POSSIBLE_SEPARATOR_LEAD_BYTES
)
_WORDS_PER_CALL = 1_024


class CachingEncoder:
    """Encodes texts without adding special tokens, caching token ids per word up to ``CACHE_BYTES``.

    A byte-level BPE tokenizer pre-tokenizes with a regex and never merges across those boundaries. Texts can therefore
    be split wherever the regex is guaranteed to split, and identical pieces get identical ids. Other tokenizers fall
    back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _splits_like_byte_level_bpe(self._tokenizer)
        self._token_bytes = _bytes_per_token(self._tokenizer)
        self._known = pa.schema(
            {"word": pa.binary(), "ids": pa.list_(pa.uint32())}
        ).empty_table()

    def encode(self, texts: pa.Array) -> Ragged:
        if not self._can_cut:
            rows = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return Ragged.of_lengths(
                np.fromiter(chain.from_iterable(rows), np.uint32), list(map(len, rows))
            )
        data, offsets = Ragged.from_binary(texts)
        is_split = _find_guaranteed_splits(data)
        # Discard any split before a text's last byte, since it was found by looking ahead into the next text.
        is_split[offsets - 1] = False
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        words = pc.dictionary_encode(Ragged(data, splits).to_binary())
        ids = self._ids_of(words.dictionary).take(words.indices)
        return Ragged(
            to_vector(ids.values),
            to_vector(ids.offsets)[np.searchsorted(splits, offsets)].astype(np.int64),
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        # Build the hash table on the smaller side: the batch's words rather than the cache.
        positions = pc.index_in(self._known["word"], words)
        hit_indices = to_vector(positions.drop_null())
        cached_ids = self._known["ids"].filter(positions.is_valid())
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        batches = (
            new_words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        new_ids = pa.chunked_array(
            map(self._encode_each, batches), cached_ids.type
        ).combine_chunks()
        new_entries = pa.table({"word": new_words, "ids": new_ids})
        if len(new_words) and self._known.nbytes + new_entries.nbytes <= CACHE_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        """Return token ids per word. Words delimited by a leading space are joined to the previous word for speed."""
        data, offsets = Ragged.from_binary(words)
        starts = offsets[:-1]
        second_bytes = data.take(offsets[:-1] + 1, mode="clip")
        is_self_delimiting = (
            (data[starts] == ord(" "))
            & (np.diff(offsets) > 1)
            & _IS_VISIBLE_LEAD_BYTE[second_bytes]
        )
        splits = np.union1d([0, len(data)], starts[~is_self_delimiting])
        strings = Ragged(data, splits).to_binary().cast(pa.string())
        encoding = self._tokenizer.encode(
            to_vector(strings).tolist(), is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray:
    """Return byte lengths indexed by token id. Byte-level tokens use one character per byte, but added tokens don't."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)


def _find_guaranteed_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte boundaries, including both ends, marking where the byte-level regex always splits."""
    is_split = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    precedes_word = _IS_VISIBLE_LEAD_BYTE.take(after)
    is_line_end = (before == ord("\n")) & precedes_word
    # A space directly before a word is part of that word. A newline directly before a word is a separate pre-token.
    is_split[:-2] = is_line_end | (before == ord(" ")) & precedes_word
    is_letter = (before | 0x20) - np.uint8(ord("a")) < 26
    is_split[1:-1] |= is_line_end | is_letter & (
        (after == ord(".")) | (after == ord(","))
    )
    return is_split


def _splits_like_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    may_split_added_token = any(
        token.lstrip
        or token.rstrip
        or _find_guaranteed_splits(
            np.frombuffer(f" {token.content}.".encode(), np.uint8)
        ).any()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    is_plain_byte_level = (
        config["type"] == "ByteLevel"
        and config["use_regex"]
        and not config["add_prefix_space"]
    )
    return is_plain_byte_level and not may_split_added_token
