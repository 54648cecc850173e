"""Compute the BPE encoding of every prefix of a word with dynamic programming.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that encoding the pair on its own yields the same two tokens. The last token of a prefix is
therefore the unique token that ends there and is compatible with the last token of the preceding
prefix, and the token count is that prefix's count plus one.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from creditloom.llm.arrays import sizes_to_offsets

# Tokens are indexed in creation order: 256 bytes, their word-final variants, then the merges.
_BYTES, _FIRST_MERGE = 256, 512
_NONE = -1

# Below this many remaining words, NumPy's per-call overhead outweighs the gain from vectorizing.
_SMALL_BATCH_WORDS = 24
_MAX_CACHED_PAIRS = 2**19


class PrefixBpe:
    """BPE prefix encoder for a vocabulary of word-internal and word-final tokens."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_suffix: str,
    ) -> None:
        alphabet = _byte_alphabet()
        base_tokens = [*alphabet, *(char + word_suffix for char in alphabet)]
        indices = {name: index for index, name in enumerate(base_tokens)}
        token_bytes = [bytes([byte]) for byte in range(_BYTES)] * 2
        is_word_final = [False] * _BYTES + [True] * _BYTES
        self._parts: list[tuple[int, int] | None] = [None] * _FIRST_MERGE
        for first, second in merges:
            if (
                first not in indices
                or second not in indices
                or first + second in indices
            ):
                raise ValueError(
                    "every merge has to make a new token out of two earlier ones"
                )
            left, right = indices[first], indices[second]
            indices[first + second] = len(self._parts)
            self._parts.append((left, right))
            token_bytes.append(token_bytes[left] + token_bytes[right])
            is_word_final.append(is_word_final[right])
        self._merged = {
            parts: token for token, parts in enumerate(self._parts) if parts
        }
        self._remembered: dict[int, bool] = {}
        self.ids = np.array([vocabulary[name] for name in indices], np.uint32)
        self.lengths = np.array([len(byte_seq) for byte_seq in token_bytes], np.int32)
        self._index_endings(token_bytes, is_word_final)

    def inner_table(
        self, data: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last token and token count at each byte, assuming its word continues.

        ``data`` holds the concatenated words and ``sizes`` their byte lengths. The computation is
        vectorized across words and advances one byte per iteration.
        """
        starts = sizes_to_offsets(sizes)[:-1]
        positions = np.arange(len(data), dtype=np.int32)
        prefix_lens = positions - np.repeat(starts, sizes).astype(np.int32) + 1
        last_tokens = self._longest_endings(data, positions, prefix_lens, closing=False)
        counts = np.ones(len(data), np.int32)
        active_words = np.flatnonzero(sizes > 1)
        offset = 1
        while len(active_words) >= _SMALL_BATCH_WORDS:
            pos = starts[active_words] + offset
            last_tokens[pos] = self._choose(
                last_tokens[pos], pos, prefix_lens[pos], last_tokens
            )
            counts[pos] = self.count_with(
                last_tokens[pos], pos, prefix_lens[pos], counts
            )
            offset += 1
            active_words = active_words[sizes[active_words] > offset]
        for start, size in zip(starts[active_words], sizes[active_words]):
            self._finish_word(
                last_tokens[start : start + size], counts[start : start + size], offset
            )
        return last_tokens, counts

    def closing_tokens(
        self,
        data: np.ndarray,
        positions: np.ndarray,
        prefix_lens: np.ndarray,
        inner_tokens: np.ndarray,
    ) -> np.ndarray:
        """Return the final token of each word of ``prefix_lens`` bytes ending at ``positions``."""
        candidates = self._longest_endings(data, positions, prefix_lens, closing=True)
        return self._choose(candidates, positions, prefix_lens, inner_tokens)

    def count_with(
        self,
        tokens: np.ndarray,
        positions: np.ndarray,
        prefix_lens: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Return the token counts of the prefixes that end with ``tokens`` at ``positions``."""
        lengths = self.lengths[tokens]
        return 1 + np.where(lengths < prefix_lens, counts[positions - lengths], 0)

    def _index_endings(
        self, token_bytes: list[bytes], is_word_final: list[bool]
    ) -> None:
        """Build a trie of reversed tokens, with roots 0 (word-internal) and 1 (word-final)."""
        edges: dict[int, int] = {}
        node_to_token, reachable = {}, []
        for token, (byte_seq, parts) in enumerate(zip(token_bytes, self._parts)):
            reachable.append(
                not parts
                or all(reachable[part] for part in parts)
                and self._stay_apart(*parts, token)
            )
            if reachable[token]:
                node = int(is_word_final[token])
                for byte in reversed(byte_seq):
                    node = edges.setdefault(node * _BYTES + byte, len(edges) + 2)
                node_to_token[node] = token
        longest = [_NONE, _NONE]
        shorter = [_NONE] * len(token_bytes)
        for edge, node in edges.items():
            longest.append(node_to_token.get(node, longest[edge // _BYTES]))
            if node in node_to_token:
                shorter[node_to_token[node]] = longest[edge // _BYTES]
        self._edges = pd.Index(np.array(list(edges), np.int64))
        self._longest, self._shorter = np.array(longest, np.int32), np.array(
            shorter, np.int32
        )

    def _longest_endings(
        self,
        data: np.ndarray,
        positions: np.ndarray,
        prefix_lens: np.ndarray,
        closing: bool,
    ) -> np.ndarray:
        """Return the longest token of at most ``prefix_lens`` bytes ending at each position."""
        deepest_nodes = np.full(len(positions), int(closing))
        rows = np.arange(len(positions))
        nodes = deepest_nodes
        depth = 0
        while len(rows):
            nodes = (
                self._edges.get_indexer(nodes * _BYTES + data[positions[rows] - depth])
                + 2
            )
            depth += 1
            matched = np.flatnonzero((nodes > 1) & (prefix_lens[rows] >= depth))
            rows, nodes = rows[matched], nodes[matched]
            deepest_nodes[rows] = nodes
        return self._longest[deepest_nodes]

    def _choose(
        self,
        tokens: np.ndarray,
        positions: np.ndarray,
        prefix_lens: np.ndarray,
        inner_tokens: np.ndarray,
    ) -> np.ndarray:
        """Shorten each of ``tokens`` in place until it is compatible with the preceding token."""
        rows = np.flatnonzero(self.lengths[tokens] < prefix_lens)
        while len(rows):
            candidates = tokens[rows]
            prev_tokens = inner_tokens[
                positions[rows] - self.lengths[candidates]
            ].astype(np.int64)
            codes, pairs = pd.factorize(prev_tokens << 32 | candidates)
            compatible = np.fromiter(
                map(self._pair_stays_apart, pairs.tolist()), bool, len(pairs)
            )
            rows = rows[~compatible[codes]]
            tokens[rows] = self._shorter[tokens[rows]]
        return tokens

    def _finish_word(
        self, last_tokens: np.ndarray, counts: np.ndarray, offset: int
    ) -> None:
        """Fill in the rest of one long word's table in place, starting at byte ``offset``."""
        tokens = last_tokens.tolist()
        totals = counts.tolist()
        get_length = self.lengths.item
        get_shorter = self._shorter.item
        for pos in range(offset, len(tokens)):
            token = tokens[pos]
            while (prev_pos := pos - get_length(token)) >= 0:
                if self._pair_stays_apart(tokens[prev_pos] << 32 | token):
                    tokens[pos], totals[pos] = token, totals[prev_pos] + 1
                    break
                token = get_shorter(token)
        last_tokens[:], counts[:] = tokens, totals

    def _pair_stays_apart(self, pair: int) -> bool:
        compatible = self._remembered.get(pair)
        if compatible is None:
            if len(self._remembered) >= _MAX_CACHED_PAIRS:
                self._remembered.clear()
            compatible = self._stay_apart(
                pair >> 32, pair & 0xFFFFFFFF, len(self._parts)
            )
            self._remembered[pair] = compatible
        return compatible

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return whether no merge ranked before ``rank_limit`` crosses the token boundary.

        Undoes the merges of both tokens, latest first. At each step, the pair at the boundary must
        not have a merge ranked before the one that consumed either token. Merges of equal rank
        apply left to right.
        """
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < _FIRST_MERGE:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: visible Latin-1 as is, the rest from U+0100 on."""
    remapped = [
        byte for byte in range(_BYTES) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(_BYTES + remapped.index(byte) if byte in remapped else byte)
        for byte in range(_BYTES)
    ]
