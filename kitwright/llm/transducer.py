"""BPE merges compiled into a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its input if and only if every adjacent pair is the BPE encoding of its
own bytes. This defines a nondeterministic automaton that reads a token byte by byte, may end it at any byte that
completes a token, and validates it against the previous token. A deterministic state is the set of active
hypotheses, each with its pending tokens. The prefix common to all hypotheses is emitted immediately, so the
output lags only a few tokens behind the input, regardless of input length.
"""

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf
from os.path import commonprefix

# Pending token ids and the bytes of the next, partial token. A state's first hypothesis has no partial token.
Hypothesis = tuple[tuple[int, ...], bytes]
State = tuple[Hypothesis, ...]

_INITIAL_STATE: State = (((), b""),)


class Transducer:
    """Encodes bytes as token ids with one transition table lookup per byte.

    Args:
        ranks: Maps each token to its id, which is also its merge priority. Must contain all 256 single bytes.
        max_arcs: Size at which the transition table is cleared and rebuilt. Bounds memory without affecting results.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 400_000) -> None:
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._proper_prefixes = {
            token[:length] for token in ranks for length in range(1, len(token))
        }
        self._may_follow = lru_cache(max_arcs // 4)(self._survives_merging)
        self._max_arcs = max_arcs
        # State ids are multiples of 256, so a state id plus a byte uniquely identifies an arc.
        self._arcs: dict[int, tuple[int, tuple[int, ...]]] = {}
        self._states = [_INITIAL_STATE]
        self._numbers = {_INITIAL_STATE: 0}

    def encode(self, data: bytes) -> list[int]:
        """Return the token ids that repeatedly merging the lowest-ranked adjacent pair would produce."""
        arcs, state_id, ids = self._arcs, 0, []
        for byte in data:
            state_id, emitted_ids = arcs.get(state_id + byte) or self._add_arc(
                state_id, byte
            )
            ids += emitted_ids
        pending_ids, _ = self._states[state_id >> 8][0]
        ids += pending_ids
        return ids

    def lookahead(self) -> int:
        """Return the maximum number of pending bytes across all states built so far."""
        return max(
            sum(len(self._tokens[token_id]) for token_id in state[0][0])
            for state in self._states
        )

    def _add_arc(self, source_id: int, byte: int) -> tuple[int, tuple[int, ...]]:
        source_state = self._states[source_id >> 8]
        if len(self._arcs) >= self._max_arcs:
            self._arcs.clear()
            self._states, self._numbers = [_INITIAL_STATE], {_INITIAL_STATE: 0}
            source_id = self._number(source_state)
        target_state, emitted_ids = self._step(source_state, bytes([byte]))
        arc = self._arcs[source_id + byte] = self._number(target_state), emitted_ids
        return arc

    def _number(self, state: State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states) << 8)
        if state_id >> 8 == len(self._states):
            self._states.append(state)
        return state_id

    def _step(self, state: State, byte: bytes) -> tuple[State, tuple[int, ...]]:
        """Consume one byte and return the next state and the token ids to emit."""
        completed_ids, open_hypotheses = (), []
        for pending_ids, partial_token in state:
            partial_token += byte
            if partial_token in self._proper_prefixes:
                open_hypotheses.append((pending_ids, partial_token))
            # The input so far has a unique encoding, so only one hypothesis can complete its token here.
            if (
                not completed_ids
                and partial_token in self._ranks
                and self._may_follow(*pending_ids[-1:], self._ranks[partial_token])
            ):
                completed_ids = (*pending_ids, self._ranks[partial_token])
        hypotheses = [(completed_ids, b""), *open_hypotheses]
        emitted_ids = commonprefix([pending_ids for pending_ids, _ in hypotheses])
        return (
            tuple(
                [
                    (pending_ids[len(emitted_ids) :], partial_token)
                    for pending_ids, partial_token in hypotheses
                ]
            ),
            emitted_ids,
        )

    def _survives_merging(self, *ids: int) -> bool:
        """Return whether applying BPE to the bytes of one or two tokens reproduces those tokens."""
        tokens = [self._tokens[token_id] for token_id in ids]
        parts = [bytes([byte]) for byte in b"".join(tokens)]
        while len(parts) > 1:
            pair_ranks = [
                self._ranks.get(left + right, inf) for left, right in pairwise(parts)
            ]
            if (min_rank := min(pair_ranks)) == inf:
                break
            i = pair_ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == tokens
