"""Batched byte-pair encoding (BPE) using speculative tokenization and verification.

A tokenization is a word's BPE encoding if and only if every token encodes to itself and every adjacent
pair encodes to that same pair. Tokens are therefore proposed by greedy longest match, all adjacent pairs
are verified at once, and only words with an invalid pair fall back to step-by-step merging.

All steps store a token id at the position of its first symbol, and ``NO_TOKEN`` at its other symbols.
"""

import heapq
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pandas as pd

from curbside.llm import arrays

NO_TOKEN = -1

# Vectorized merging takes one pass per merge, so longer words are merged individually with a heap.
_MAX_SYMBOLS_IN_STEP = 96

_NO_MERGE_RANK = np.iinfo(np.int32).max


class MergeRules:
    """A vocabulary's BPE merge rules, given in rank order as rows of left, right and merged token ids."""

    def __init__(self, merges: np.ndarray, symbols: np.ndarray):
        left, right, self._merged = merges.T
        self._size = int(max(merges.max(initial=0), symbols.max())) + 1
        self._pairs = pd.Index(left * self._size + right)
        self._made_at = np.full(self._size, -1)
        self._made_at[self._merged] = np.arange(len(merges))
        self._left, self._right = left, right

        symbols_by_token = {symbol: (symbol,) for symbol in symbols.tolist()}
        for left_id, right_id, merged_id in merges.tolist():
            if (
                merged_id in symbols_by_token
                or left_id not in symbols_by_token
                or right_id not in symbols_by_token
            ):
                raise ValueError(
                    "Each token must come from one merge of tokens that are made before it"
                )
            symbols_by_token[merged_id] = (
                symbols_by_token[left_id] + symbols_by_token[right_id]
            )
        offsets = arrays.lengths_to_offsets(list(map(len, symbols_by_token.values())))
        encoded = self.merge(
            np.fromiter(chain.from_iterable(symbols_by_token.values()), np.int64),
            offsets,
        )[offsets[:-1]]

        # Build a trie of the tokens that encode to themselves. Edge n leads to node n + 1.
        edges, token_by_node = {}, {}
        for (token, token_symbols), encoded_as in zip(
            symbols_by_token.items(), encoded.tolist(), strict=True
        ):
            if token == encoded_as:
                node = 0
                for symbol in token_symbols:
                    node = edges.setdefault(node * self._size + symbol, len(edges) + 1)
                token_by_node[node] = token
        self._edges = pd.Index(np.fromiter(edges, np.int64))
        self._token_at = np.full(len(edges) + 1, NO_TOKEN)
        self._token_at[list(token_by_node)] = list(token_by_node.values())

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode non-empty words, storing each token id at the position of its first symbol."""
        token_ids = self.propose(symbols, offsets)
        failed = self.failing_words(token_ids, offsets)
        lengths = np.diff(offsets)[failed]
        positions = arrays.expand_ranges(offsets[failed], lengths)
        token_ids[positions] = self.merge(
            symbols[positions], arrays.lengths_to_offsets(lengths)
        )
        return token_ids

    def propose(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize each word from left to right by greedy longest match."""
        token_ids = np.full(len(symbols), NO_TOKEN)
        # Split long words into chunks to limit the number of iterations. Verification catches any wrong splits.
        num_chunks = -(-np.diff(offsets) // _MAX_SYMBOLS_IN_STEP)
        start = (
            np.repeat(offsets[:-1], num_chunks)
            + arrays.expand_ranges(0, num_chunks) * _MAX_SYMBOLS_IN_STEP
        )
        end = np.append(start, len(symbols))[1:]
        while len(start):
            match_end = start.copy()
            active = np.arange(len(start))
            pos = start
            node = np.zeros(len(start), np.int64)
            while len(active):
                node = self._edges.get_indexer(node * self._size + symbols[pos]) + 1
                pos = pos + 1
                matched = np.flatnonzero(self._token_at[node] != NO_TOKEN)
                token_ids[start[active[matched]]], match_end[active[matched]] = (
                    self._token_at[node[matched]],
                    pos[matched],
                )
                remaining = np.flatnonzero((node > 0) & (pos < end[active]))
                active = active[remaining]
                pos = pos[remaining]
                node = node[remaining]
            start = match_end[match_end < end]
            end = end[match_end < end]
        return token_ids

    def failing_words(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of words where a merge across a token boundary would have taken priority.

        The merges that produced each adjacent pair are undone in reverse order. A word fails if the two
        tokens at the boundary ever have a merge that ranks before the one just undone; the leftmost wins ties.
        """
        positions = np.flatnonzero(token_ids != NO_TOKEN)
        tokens = token_ids[positions]
        word_idx = arrays.offsets_to_parent_indices(offsets)[positions]
        pair_idx = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        left = tokens[pair_idx]
        right = tokens[pair_idx + 1]
        word_idx = word_idx[pair_idx]
        rank_limit = _NO_MERGE_RANK
        failed = np.zeros(len(offsets) - 1, bool)
        while len(word_idx):
            failed[word_idx[self._ranks(left, right) < rank_limit]] = True
            remaining = np.flatnonzero(
                ~failed[word_idx]
                & (np.maximum(self._made_at[left], self._made_at[right]) >= 0)
            )
            left = left[remaining]
            right = right[remaining]
            word_idx = word_idx[remaining]
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            left_is_later = left_rank > right_rank
            rank_limit = np.where(left_is_later, left_rank, right_rank + 1)
            left = np.where(left_is_later, self._right[left_rank], left)
            right = np.where(left_is_later, right, self._left[right_rank])
        return np.flatnonzero(failed)

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode words with standard BPE: repeatedly merge the leftmost pair with the lowest rank."""
        token_ids = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        is_short = lengths <= _MAX_SYMBOLS_IN_STEP
        for start, end in zip(
            offsets[:-1][~is_short], offsets[1:][~is_short], strict=True
        ):
            token_ids[start:end] = self._merge_long(symbols[start:end].tolist())

        positions = arrays.expand_ranges(offsets[:-1][is_short], lengths[is_short])
        lengths = lengths[is_short]
        while len(lengths):
            bounds = arrays.lengths_to_offsets(lengths)
            tokens = token_ids[positions]
            ranks = self._ranks(tokens, np.roll(tokens, -1))
            ranks[bounds[1:] - 1] = _NO_MERGE_RANK
            best_rank, best_idx = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), bounds[:-1]),
                1 << 32,
            )
            can_merge = best_rank < _NO_MERGE_RANK
            token_ids[positions[best_idx[can_merge]]] = self._merged[
                best_rank[can_merge]
            ]
            token_ids[positions[best_idx[can_merge] + 1]] = NO_TOKEN
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[best_idx[can_merge] + 1] = False
            positions = positions[keep_mask]
            lengths = lengths[can_merge] - 1
        return token_ids

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank. A lookup miss gives -1, which the bitmask turns into ``_NO_MERGE_RANK``."""
        return self._pairs.get_indexer(left * self._size + right) & _NO_MERGE_RANK

    @cached_property
    def _rank_of(self) -> dict[tuple[int, int], int]:
        return {
            pair: rank
            for rank, pair in enumerate(
                zip(self._left.tolist(), self._right.tolist(), strict=True)
            )
        }

    def _merge_long(self, token_ids: list[int]) -> list[int]:
        rank_by_pair = self._rank_of
        num_symbols = len(token_ids)
        token_ids = [*token_ids, NO_TOKEN]
        prev_pos = list(range(-1, num_symbols))
        next_pos = list(range(1, num_symbols + 1))
        heap = [
            (rank_by_pair[pair], pos)
            for pos, pair in enumerate(pairwise(token_ids))
            if pair in rank_by_pair
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_by_pair.get((token_ids[pos], token_ids[next_pos[pos]])) != rank:
                continue
            token_ids[pos], token_ids[next_pos[pos]] = int(self._merged[rank]), NO_TOKEN
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (pair := (token_ids[left], token_ids[right])) in rank_by_pair:
                    heapq.heappush(heap, (rank_by_pair[pair], left))
        return token_ids[:num_symbols]
