"""Token ids from a file of the `tokenizers` library, for use inside tasks."""

import json
import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from genoframe.functions.arrow import flatten_bytes, flatten_lists, to_lists, to_strings
from genoframe.llm.texts import (
    LONG_BYTES,
    pieces,
    extract_in_slices,
    lookup_indices,
    split_words,
)

# A task starts afresh once the words whose ids it remembers take this many bytes.
REMEMBERED_BYTES = 16 << 20

# The library holds hundreds of bytes for every id, and is quickest with little text at a time.
_CALL_BYTES = 512

# How the file of a word-ending BPE lower-cases a text and cuts it into runs of letters or signs.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# A plain word is Latin-1 letters, which need no normalising, and then any of these signs.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PUNCTUATION = "!\"#$%&'()*+,-./:;?"


class Encoder:
    """Encodes whole texts as the library does, without adding special tokens.

    A word-ending BPE treats every word on its own, so the library is asked for each word only
    once, whatever its case and the signs after it. Other tokenizers are given the whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_ends = _word_ends(json.loads(definition))
        self._letters = _EncodingCache()
        self._others = _EncodingCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the offsets that delimit each text's."""
        if self._word_ends is None:
            return flatten_lists(self._encode_each(texts))
        if pc.binary_length(texts).to_numpy().max(initial=0) > LONG_BYTES:
            return extract_in_slices(self._encode_by_word, texts)
        return self._encode_by_word(texts)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = split_words(texts.cast(pa.string()))
        numbered = words.dictionary_encode()
        ids, offsets = flatten_lists(
            self._encode_words(numbered.dictionary).take(numbered.indices)
        )
        return ids, offsets[word_offsets]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word in two halves: its letters if it is plain, and the rest."""
        letters = pc.ascii_rtrim(words, _PUNCTUATION)
        is_plain = pc.match_substring_regex(letters, f"^[{_LETTERS}]*$")
        codes, edges = flatten_bytes(words)
        cuts = np.repeat(edges, 2)[:-1]
        cuts[1::2] += pc.if_else(is_plain, pc.binary_length(letters), 0).to_numpy()
        halves = to_strings(codes, cuts)
        order = np.arange(2 * len(words))
        firsts = self._letters.ids_of(
            pc.utf8_lower(halves.take(order[::2])), self._encode_letters
        )
        seconds = self._others.ids_of(halves.take(order[1::2]), self._encode_each)
        both = pa.concat_arrays([firsts, seconds])
        ids, offsets = flatten_lists(both.take(order.reshape(2, -1).T.ravel()))
        return to_lists(ids, offsets[::2])

    def _encode_letters(self, runs: pa.Array) -> pa.Array:
        """Encode many runs of letters per call. Each ends at the next id that ends a word."""
        edges = [piece.start for piece in pieces(runs, _CALL_BYTES)] + [len(runs)]
        ids, _ = flatten_lists(
            self._encode_each(pc.binary_join(to_lists(runs, edges), " "))
        )
        ends = np.r_[0, 1 + np.flatnonzero(np.isin(ids, self._word_ends))]
        return to_lists(
            ids, ends[np.r_[0, np.cumsum(pc.binary_length(runs).to_numpy() > 0)]]
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        parts, lengths = [np.zeros(0, np.int32)], [0]
        for piece in pieces(texts, _CALL_BYTES):
            batch = texts[piece].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            lists = [encoding.ids for encoding in encodings]
            lengths.extend(map(len, lists))
            parts.append(np.fromiter(chain.from_iterable(lists), np.int32))
        return to_lists(np.concatenate(parts), np.cumsum(lengths))


class _EncodingCache:
    """The ids of the strings that have been encoded so far."""

    def __init__(self):
        self._known = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids_of(
        self, strings: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """A list of ids for each string; `encode` sees only those that are new."""
        if self._known.nbytes > REMEMBERED_BYTES:
            self._known, self._ids = self._known[:0], self._ids[:0]
        numbered = strings.dictionary_encode()
        places = lookup_indices(numbered.dictionary, self._known)
        new = numbered.dictionary.filter(places < 0)
        places[places < 0] = len(self._known) + np.arange(len(new))
        self._known = pa.concat_arrays([self._known, new])
        self._ids = pa.concat_arrays([self._ids, encode(new)])
        return self._ids.take(places[numbered.indices.to_numpy()])


def _word_ends(definition: dict) -> np.ndarray | None:
    """The ids that end a word, if the definition is that of a word-ending BPE."""
    model = definition["model"]
    suffix = model.get("end_of_word_suffix")
    within_plain_word = re.compile(f"[{_LETTERS}{re.escape(_PUNCTUATION)}]*")
    works_by_word = (
        suffix
        and not model.get("dropout")
        and (definition["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITS
        and not any(
            within_plain_word.fullmatch(token["content"])
            or re.search(r"\s", token["content"])
            for token in definition["added_tokens"]
        )
    )
    if not works_by_word:
        return None
    return np.array(
        [number for token, number in model["vocab"].items() if token.endswith(suffix)]
    )
