"""Token counts of whole texts under a unigram language model of pieces.

A pre-token's best split into pieces comes from forward scores: the best score
of every prefix. Words share prefixes, so the distinct pre-tokens of a batch
form a trie and each of its nodes is scored once. Counts are kept at the nodes
where a pre-token ends, and a text's count is the sum over its pre-tokens.
"""

from __future__ import annotations

import functools
import math

from chairside.llm.piece_model import BYTE, CONTROL, SEGMENT, SPACE, UNIGRAM, UNKNOWN, PieceModel

# Distinct pre-tokens whose counts a worker process keeps.
MAX_PRE_TOKENS = 1_000_000

# How much worse than the rarest piece a character without a piece is.
UNKNOWN_PENALTY = 10.0


def unigram_scores(model: PieceModel) -> dict[str, float]:
    """Log probabilities of the pieces that can occur in a text.

    Unigram models store them. Merge models store only ranks; their pieces get
    the probabilities of Zipf's law for those ranks.
    """
    usable = [i for i, kind in enumerate(model.kinds) if kind not in (UNKNOWN, CONTROL, BYTE)]
    if model.model_type == UNIGRAM:
        return {model.pieces[i]: model.scores[i] for i in usable}
    usable.sort(key=lambda i: -model.scores[i])
    total = math.log(sum(1 / rank for rank in range(1, len(usable) + 1)))
    return {model.pieces[i]: -math.log(rank) - total for rank, i in enumerate(usable, 1)}


class UnigramCounter:
    """Counts tokens; every prefix that pre-tokens share is scored once."""

    def __init__(self, scores: dict[str, float], max_pre_tokens: int = MAX_PRE_TOKENS):
        self._scores = scores
        self._unknown = min(scores.values()) - UNKNOWN_PENALTY
        lengths: dict[str, set[int]] = {}
        for piece in scores:
            lengths.setdefault(piece[-1], set()).add(len(piece))
        self._lengths = {end: sorted(of, reverse=True) for end, of in lengths.items()}
        self._counts: dict[str, int] = {}
        self._max = max_pre_tokens

    def _score(self, pre_tokens: list[str]) -> None:
        """Walk the trie of ``pre_tokens`` depth first and store a count per end.

        In sorted order each pre-token follows those it shares its longest
        prefix with, so the lists below are the path from the root.
        """
        scores, lengths, unknown = self._scores, self._lengths, self._unknown
        best, tokens, path = [0.0], [0], ""
        for word in sorted(pre_tokens):
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                char, top, count = word[end - 1], -math.inf, 0
                for length in lengths.get(char, ()):
                    if length <= end and (own := scores.get(word[end - length:end])) is not None:
                        if (score := best[end - length] + own) > top:
                            top, count = score, tokens[end - length] + 1
                if char not in scores and (score := best[end - 1] + unknown) > top:
                    # Such a character is written as its UTF-8 bytes.
                    top, count = score, tokens[end - 1] + len(char.encode())
                best.append(top)
                tokens.append(count)
            self._counts[word] = tokens[-1]
            path = word

    def count(self, texts) -> list[int]:
        """Tokens of each text; null and empty texts have none."""
        split = [SEGMENT.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        distinct = set().union(*split)
        new = [w for w in distinct if w not in self._counts]
        if len(self._counts) + len(new) > self._max:
            self._counts, new = {}, list(distinct)
        self._score(new)
        return [sum(map(self._counts.__getitem__, words)) for words in split]


@functools.lru_cache(maxsize=2)
def unigram_counter(path: str) -> UnigramCounter:
    """The worker process's counter for this model file, kept between tasks."""
    return UnigramCounter(unigram_scores(PieceModel.read(path)))
