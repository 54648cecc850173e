"""Apply a lower-casing BPE tokenizer with word ends to a block of texts."""

import json
import re
import unicodedata
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers

from creditloom.llm.arrays import (
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
)
from creditloom.llm.prefix_bpe import PrefixBpe

# Each distinct word is processed once per block, so larger blocks deduplicate more work.
TOKENIZER_BLOCK_BYTES = 6 * 2**20

# The normalisers and pre-tokenizer pattern that the tokenizer file must specify.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
_WORD_PATTERN = _CONTRACTIONS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Byte classes under that pattern. Each digit is a separate word.
_SPACE, _LETTER, _SYMBOL, _DIGIT, _DIGIT_TAIL = range(5)
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


class _NormalizedText(NamedTuple):
    """A text's normalised bytes, their byte classes and the byte offset of each character."""

    data: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray


class WordTokenizer:
    """Reproduces the token counts and IDs of the ``tokenizers`` library for a tokenizer JSON file.

    The file must describe a BPE model with an end-of-word suffix over lowercased NFC text with
    whitespace dropped. Special tokens in a text are encoded as single tokens, and none are added.
    The library normalises and classifies each character; :class:`PrefixBpe` applies the merges.
    """

    def __init__(self, path: str) -> None:
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        hf_tokenizer = Tokenizer.from_str(config_json)
        model = config["model"]
        pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if (
            not model.get("end_of_word_suffix")
            or (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
            or pre_tokenizers[0].get("pattern") != {"Regex": _WORD_PATTERN}
        ):
            raise ValueError(
                f"{path} is not a lower-casing BPE tokenizer with word ends"
            )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._bpe = PrefixBpe(model["vocab"], merges, model["end_of_word_suffix"])
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, self._special_ids)) or '(?!)'})"
        )
        self._characters: dict[int, tuple[bytes, bytes]] = {}

    def compose(self, text: str) -> str:
        """NFC-normalise the text between special tokens. This does not change its tokenization."""
        if unicodedata.is_normalized("NFC", text):
            return text
        return "".join(map(normalizers.NFC().normalize_str, self._specials.split(text)))

    def count_steps(self, nfc_texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return per-character token count deltas, with a leading 0 per text, and text offsets."""
        text, bounds, codes, offsets = _split_distinct_chunks(nfc_texts)
        normalized = self._spell(text)
        special_spans = [match.span() for match in self._specials.finditer(text)]
        # An incomplete prefix of a special token is tokenized as plain text.
        for _, end in special_spans:
            normalized.kinds[normalized.offsets[end - 1] : normalized.offsets[end]] = (
                _SPACE
            )
        starts, sizes, contractions = _find_words(normalized)

        positions = concat_ranges(starts, sizes)
        data = normalized.data[positions]
        all_indices = np.arange(len(positions))
        prefix_lengths = concat_ranges(1, sizes)
        inner_tokens, inner_counts = self._bpe.inner_table(data, sizes)
        closing_tokens = self._bpe.closing_tokens(
            data, all_indices, prefix_lengths, inner_tokens
        )
        counts = self._bpe.count_with(
            closing_tokens, all_indices, prefix_lengths, inner_counts
        )
        # Truncated after its first letter, a contraction such as 're is two one-byte words.
        counts[np.searchsorted(positions, contractions + 1)] = 2

        byte_deltas = np.zeros(len(normalized.data), np.int32)
        byte_deltas[positions] = np.where(
            prefix_lengths > 1, np.diff(counts, prepend=0), counts
        )
        char_deltas = np.diff(sizes_to_offsets(byte_deltas)[normalized.offsets])
        for start, end in special_spans:
            char_deltas[end - 1] = 1 - char_deltas[start : end - 1].sum()
        return _expand_chunk_values(
            pa.array(char_deltas).cast(pa.int8()).to_numpy(), bounds, codes, offsets
        )

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offset of each text's first ID."""
        text, bounds, codes, offsets = _split_distinct_chunks(
            [self.compose(text) for text in texts]
        )
        normalized = self._spell(text)
        # Encode each special token as a one-byte placeholder word, then overwrite its ID.
        special_ids = {}
        for match in self._specials.finditer(text):
            start, end = normalized.offsets[list(match.span())]
            normalized.kinds[start], normalized.kinds[start + 1 : end] = _DIGIT, _SPACE
            special_ids[start] = self._special_ids[match[0]]
        starts, sizes, _ = _find_words(normalized)

        data = normalized.data[concat_ranges(starts, sizes)]
        positions = sizes_to_offsets(sizes)[1:] - 1
        inner_tokens, inner_counts = self._bpe.inner_table(data, sizes)
        tokens = self._bpe.closing_tokens(data, positions, sizes, inner_tokens)
        id_offsets = sizes_to_offsets(
            self._bpe.count_with(tokens, positions, sizes, inner_counts)
        )
        ids = np.empty(id_offsets[-1], "<u4")
        first_slots = id_offsets[:-1]
        slots = id_offsets[1:] - 1
        while len(slots):
            ids[slots] = self._bpe.ids[tokens]
            pending = np.flatnonzero(slots > first_slots)
            positions = (positions - self._bpe.lengths[tokens])[pending]
            tokens = inner_tokens[positions]
            first_slots = first_slots[pending]
            slots = slots[pending] - 1
        ids[id_offsets[np.searchsorted(starts, list(special_ids))]] = list(
            special_ids.values()
        )
        chunk_offsets = id_offsets[np.searchsorted(starts, normalized.offsets[bounds])]
        return _expand_chunk_values(ids, chunk_offsets, codes, offsets)

    def _spell(self, text: str) -> _NormalizedText:
        codes, code_points = pd.factorize(
            np.frombuffer(text.encode("utf-32-le"), "<u4")
        )
        normalized_chars, byte_classes = zip(
            *map(self._character, code_points.tolist())
        )
        data, offsets = flatten_bytes(
            pa.array(normalized_chars, pa.binary()).take(codes)
        )
        byte_classes = flatten_bytes(pa.array(byte_classes, pa.binary()).take(codes))[0]
        return _NormalizedText(data, byte_classes.copy(), offsets)

    def _character(self, code_point: int) -> tuple[bytes, bytes]:
        """Return a character's normalised bytes and their byte classes, caching the result."""
        if code_point not in self._characters:
            normalized = self._normalizer.normalize_str(chr(code_point))
            self._characters[code_point] = normalized.encode(), b"".join(
                map(self._kinds, normalized)
            )
        return self._characters[code_point]

    def _kinds(self, character: str) -> bytes:
        size = len(character.encode())
        for byte_class, prefix, expected_words in (
            (_SPACE, "", 0),
            (_LETTER, "a", 1),
            (_SYMBOL, "!", 1),
        ):
            if (
                len(self._splitter.pre_tokenize_str(prefix + character))
                == expected_words
            ):
                return bytes([byte_class] * size)
        return bytes([_DIGIT] + [_DIGIT_TAIL] * (size - 1))


def _split_distinct_chunks(
    texts: list[str],
) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """Split texts at every ASCII whitespace character and dictionary-encode the chunks.

    Returns the distinct chunks as one string, each prefixed with a space; each chunk's offset in
    that string; the dictionary codes of all texts' chunks; and each text's offset into the codes.
    """
    spaced_texts = pa.array(
        [text.encode().translate(_WHITESPACE_TO_SPACE) for text in texts], pa.string()
    )
    chunk_lists = pc.split_pattern(spaced_texts, " ")
    chunks = chunk_lists.flatten().dictionary_encode()
    unique_chunks = pc.binary_join_element_wise("", chunks.dictionary, " ")
    bounds = sizes_to_offsets(pc.utf8_length(unique_chunks).to_numpy())
    text = flatten_bytes(unique_chunks)[0].tobytes().decode()
    return text, bounds, chunks.indices.to_numpy(), chunk_lists.offsets.to_numpy()


def _find_words(
    normalized: _NormalizedText,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and size of each word, and the starts of three-byte contractions."""
    byte_classes = normalized.kinds
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = (byte_classes[1:] != byte_classes[:-1]) & (
        byte_classes[1:] != _DIGIT_TAIL
    ) | (byte_classes[1:] == _DIGIT)
    long_contractions = []
    for match in re.finditer(_CONTRACTIONS.encode(), normalized.data.tobytes()):
        start, end = match.span()
        if is_boundary[start]:
            is_boundary[start + 1], is_boundary[end] = False, True
            if end - start == 3:
                long_contractions.append(start)
    boundaries = np.flatnonzero(is_boundary)
    is_word = byte_classes[boundaries[:-1]] != _SPACE
    return (
        boundaries[:-1][is_word],
        np.diff(boundaries)[is_word],
        np.array(long_contractions, np.int64),
    )


def _expand_chunk_values(
    values: np.ndarray, bounds: np.ndarray, codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the values of the distinct chunks back into text order, with per-text offsets."""
    data, byte_offsets = flatten_bytes(binary_array(values, bounds).take(codes))
    return data.view(values.dtype), byte_offsets[offsets] // values.itemsize
