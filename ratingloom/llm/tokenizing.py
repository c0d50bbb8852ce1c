"""Encode texts as token ids using a Hugging Face `tokenizers` file.

The `tokenizers` and `tiktoken` packages are imported lazily so that the other corpus operators
work without them.
"""

import json
import os
from dataclasses import dataclass
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratingloom.llm.batches import lengths_to_offsets

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# Pre-tokenization pattern for byte-level BPE. The atomic group only serves to avoid backtracking.
WORD_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Under WORD_PATTERN, a space followed by one of these non-whitespace characters always starts a
# word. The lookup table marks the leading UTF-8 bytes of the same characters.
WORD_START = " [!-~\u00c0-\u0fff\u4000-\U0010ffff]"
IS_WORD_START_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
# The regex engine overflows its stack on words of about a million characters.
LONGEST_RANKED_WORD = 1 << 18
ID_LIST_TYPE = pa.large_list(pa.uint32())
# Bytes that a byte-level vocabulary maps to themselves. The rest map to U+0100 onwards.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """A serializable tokenizer definition to send to tasks. Encoding adds no special tokens.

    For a plain byte-level BPE, `ranks` holds the merge ranks, which lets `tiktoken` compute the
    same ids several times faster. All other cases fall back to `tokenizers`.
    """

    definition: str
    added_tokens: tuple[str, ...]
    ranks: dict[bytes, int] | None

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load a tokenizer file from `folder`, which defaults to `$TOKENIZER_DIR`."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            "utf-8"
        )
        spec = json.loads(definition)
        added_tokens = tuple(token["content"] for token in spec["added_tokens"])
        return cls(
            definition, added_tokens, _merge_ranks(spec, _parse_tokenizer(definition))
        )


class Encoder:
    """Per-task encoder that converts batches of texts to token ids."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokenizer = None
        if ranks := vocabulary.ranks:
            import tiktoken

            self._ranked = tiktoken.Encoding(
                "ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat uint32 array of token ids and each text's offset into it.

        If `ranks` is available, texts are split into words and each distinct word is encoded once.
        """
        if not self._vocabulary.ranks:
            ids = pa.array(map(self._by_definition, texts.to_pylist()), ID_LIST_TYPE)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words, first_word_idx = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[first_word_idx]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        needs_fallback = pc.binary_length(words).to_numpy() > LONGEST_RANKED_WORD
        for token in self._vocabulary.added_tokens:
            needs_fallback |= np.array(pc.match_substring(words, token))
        # Words that begin with WORD_START can be concatenated and encoded in a single call.
        is_batched = ~needs_fallback & np.array(
            pc.match_substring_regex(words, f"^{WORD_START}")
        )
        batched_words = words.filter(is_batched)
        data, offsets = _bytes_and_offsets(batched_words)
        ids = self._by_rank(data.tobytes().decode())
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        unbatched_ids = [
            self._by_definition(word) if fallback else self._by_rank(word)
            for word, fallback in zip(
                words.filter(~is_batched).to_pylist(), needs_fallback[~is_batched]
            )
        ]
        encoded = [
            pa.LargeListArray.from_arrays(token_offsets, ids),
            pa.array(unbatched_ids, ID_LIST_TYPE),
        ]
        indices = (
            np.where(
                is_batched,
                np.cumsum(is_batched),
                len(batched_words) + np.cumsum(~is_batched),
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(indices)

    def _by_rank(self, text: str) -> np.ndarray:
        return self._ranked.encode_to_numpy(text, disallowed_special=())

    def _by_definition(self, text: str) -> np.ndarray:
        if self._tokenizer is None:
            self._tokenizer = _parse_tokenizer(self._vocabulary.definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and each text's byte offset."""
    _, offsets_buffer, data = (large_texts := texts.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[large_texts.offset :][
        : len(large_texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before every `WORD_START`; return the words and each text's first word index."""
    data, offsets = _bytes_and_offsets(texts)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = IS_WORD_START_BYTE[data[spaces + 1]]
    # A trailing space in one text must not start a word in the next.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)


def _merge_ranks(spec: dict, tokenizer: "Tokenizer") -> dict[bytes, int] | None:
    """Map token bytes to ids if merging by lowest id provably matches the tokenizer, else None.

    This holds when ids increase in merge order and every token encodes as itself: two adjacent
    pieces that form a token are then always the pair that the tokenizer merges into it.
    """
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_plain_bpe = (
        model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            t["lstrip"] or t["rstrip"] or " " in t["content"]
            for t in spec["added_tokens"]
        )
    )
    if not is_plain_bpe:
        return None
    char_to_byte = {chr(code): code for code in PRINTABLE_BYTES}
    unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    char_to_byte |= {chr(256 + i): code for i, code in enumerate(unprintable)}
    vocab = model["vocab"]
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*char_to_byte, *merged]
    round_trips = all(
        [t.value for t in tokenizer.model.tokenize(word)] == [word] for word in tokens
    )
    if not round_trips or merged != sorted(set(merged), key=vocab.get):
        return None
    return {bytes(map(char_to_byte.get, token)): vocab[token] for token in tokens}


def _parse_tokenizer(definition: str) -> "Tokenizer":
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)
