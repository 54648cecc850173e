"""Pre-tokenize texts with a regex pattern exactly as tiktoken does."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from creditloom.llm.arrays import find_run_starts

# This code point is unassigned in every Unicode version.
_UNASSIGNED_CODE_POINT = 0x10FFFF


class WordSplitter:
    """Splits texts into pattern matches using the ``regex`` module.

    That module may support a newer Unicode version than tiktoken, which does not recognise newly
    added letters. To get the same splits, such characters are replaced with an unassigned
    placeholder code point during matching.
    """

    def __init__(self, pattern: str) -> None:
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern may not have capturing groups")
        self._newer = _find_newer_unicode_ranges()

    def split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield the words of each text. ``texts`` must not contain nulls."""
        char_class = "".join(
            rf"\x{{{span[0]:X}}}-\x{{{span[-1]:X}}}" for span in self._newer
        )
        has_newer_flags = pc.match_substring_regex(texts, f"[{char_class}]").to_pylist()
        placeholders = {
            code_point: _UNASSIGNED_CODE_POINT
            for span in self._newer
            for code_point in span
        }
        for value, has_newer in zip(texts, has_newer_flags):
            text = value.as_py()
            if has_newer:
                matches = self._pattern.finditer(text.translate(placeholders))
                yield [text[match.start() : match.end()] for match in matches]
            else:
                yield self._pattern.findall(text)


def _find_newer_unicode_ranges() -> list[range]:
    """Return the code point ranges assigned in ``regex`` but not tiktoken, plus the placeholder."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assigned_chars = "".join(regex.findall(r"[^\p{Cn}\p{Cs}]+", all_chars))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    unassigned_filter = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    code_points = np.array(
        [
            *map(
                ord,
                unassigned_filter.decode(
                    unassigned_filter.encode_ordinary(assigned_chars)
                ),
            ),
            _UNASSIGNED_CODE_POINT,
        ]
    )
    runs = np.split(
        code_points, find_run_starts(code_points - np.arange(len(code_points)))[1:]
    )
    return [range(run[0], run[-1] + 1) for run in runs]
