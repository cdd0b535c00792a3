"""Linear-time byte pair encoding (BPE) of a single word, by backtracking over longest matches.

A token sequence is the encoding of a word if and only if every adjacent pair is compatible,
meaning that re-encoding their characters yields the same two tokens (van Antwerpen and Neubeck,
"So many tokens, so little time", 2024). The encoder scans left to right, greedily picks the longest
token compatible with the previous one, and backtracks to shorter tokens at a dead end. A position
whose candidates are exhausted is never searched again.
"""

from collections.abc import Iterable, Mapping
from functools import lru_cache

import ahocorasick

# A full compatibility table would have billions of entries, so cache only recently used pairs.
_PAIR_CACHE_SIZE = 1 << 17
_UNMERGED = -1


class BacktrackingEncoder:
    """A BPE encoder built from a base vocabulary and `merges` of (left, right, merged) token ids.

    `base_vocab` maps single characters to token ids. `merges` must be in training order.
    """

    def __init__(
        self, base_vocab: Mapping[str, int], merges: Iterable[tuple[int, int, int]]
    ):
        id_to_text = {token: char for char, token in base_vocab.items()}
        self._rank = dict.fromkeys(id_to_text, _UNMERGED)
        self._rank_of_pair: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        missing_ids: set[int] = set()
        for rank, (left, right, merged) in enumerate(merges):
            # Skip unreachable merges, where earlier merges prevent the pair from ever forming.
            if left not in id_to_text or right not in id_to_text:
                missing_ids.update({left, right} - id_to_text.keys())
            elif self._stay_apart(left, right):
                id_to_text[merged] = id_to_text[left] + id_to_text[right]
                self._rank[merged] = self._rank_of_pair[left, right] = rank
                self._halves[merged] = left, right
        if missing_ids & id_to_text.keys():
            raise ValueError("a merge uses a token that only a later merge makes")

        self._automaton = ahocorasick.Automaton()
        for token, text in id_to_text.items():
            self._automaton.add_word(text, (token, len(text)))
        self._automaton.make_automaton()
        self.compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, word: str) -> list[int]:
        """Return the token ids for `word`, equivalent to applying the merges in rank order."""
        # Remaining candidate tokens starting at each position, longest last.
        candidates: list[list[tuple[int, int]]] = [[] for _ in word]
        for end_index, match in self._automaton.iter(word):
            candidates[end_index + 1 - match[1]].append(match)

        tokens = []
        starts = []
        position = 0
        end = len(word)
        compatible = self.compatible
        while position < end:
            if not candidates[position]:
                tokens.pop()
                position = starts.pop()
                continue
            token, length = candidates[position].pop()
            if not tokens or compatible(tokens[-1], token):
                tokens.append(token)
                starts.append(position)
                position += length
        return tokens

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible, i.e. no merge applies across their boundary.

        Undoes both tokens' merges in reverse rank order. A merge across the boundary takes
        priority if its rank is lower than the one just undone. Ties go to the leftmost merge.
        """
        rank, rank_limit = self._rank, float("inf")
        while self._rank_of_pair.get((left, right), rank_limit) >= rank_limit:
            if rank[left] > rank[right]:
                rank_limit = rank[left]
                left = self._halves[left][1]
            elif rank[right] != _UNMERGED:
                rank_limit = rank[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False
