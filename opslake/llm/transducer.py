"""A word-level BPE tokenizer modeled as a deterministic transducer that emits token counts.

A state consists of the current pre-token's type and the pending bytes whose tokenization could
still change. Byte-pair encoding needs only bounded lookahead (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023), so the state space is finite. It is still far too large to
enumerate, so transitions are compiled lazily on first use.
"""

from __future__ import annotations

import json
import math
from functools import lru_cache
from os.path import commonprefix

import numpy as np
from tokenizers import Tokenizer

from opslake.llm.vocabularies import merge_pairs
from opslake.llm.words import distinct, sizes_to_offsets, concat_ranges

START_STATE = 0

# The pre-tokenizer pattern that the transitions implement, and the contractions it matches.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_SPACE, _LETTER, _NUMBER, _SYMBOL, _CONTRACTION = " LNSC"
_SYMBOL_BITS, _STATE_BITS = 21, 32
_STATE_MASK = (1 << _STATE_BITS) - 1


class CountingTransducer(dict):
    """Transition table from ``state << 21 | code point`` to ``tokens emitted << 32 | next state``.

    Expects normalized text. A space flushes pending tokens and returns to ``START_STATE``.
    """

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        self._split = Tokenizer.from_str(tokenizer_json).pre_tokenizer.pre_tokenize_str
        self._word_end = model["end_of_word_suffix"] or ""
        self._ranks = {
            " ".join(pair): rank for rank, pair in enumerate(model["merges"])
        }
        subwords = {token.removesuffix(self._word_end) for token in model["vocab"]}
        self._beginnings = {
            subword[: i + 1] for subword in subwords for i in range(len(subword))
        }
        self._classify = lru_cache(1 << 16)(self._classify)
        self._token_sizes = lru_cache(1 << 16)(self._token_sizes)
        self.reset()

    def reset(self) -> None:
        """Clear all compiled transitions, invalidating existing state ids."""
        self.clear()
        self._states, self._numbers = [_SPACE], {_SPACE: START_STATE}

    def __missing__(self, key: int) -> int:
        state_id, symbol = divmod(key, 1 << _SYMBOL_BITS)
        state = self._states[state_id]
        emitted, next_state = self._advance(state[0], state[1:], chr(symbol))
        if next_state not in self._numbers:
            self._numbers[next_state] = len(self._states)
            self._states.append(next_state)
        self[key] = transition = emitted << _STATE_BITS | self._numbers[next_state]
        return transition

    def _advance(self, mode: str, pending: str, character: str) -> tuple[int, str]:
        char_class, encoded = self._classify(character)
        emitted = 0
        if mode == _CONTRACTION:
            candidate = pending + encoded
            if candidate in _CONTRACTIONS:
                return len(self._token_sizes(candidate, True)), _SPACE
            if any(contraction.startswith(candidate) for contraction in _CONTRACTIONS):
                return 0, _CONTRACTION + candidate
            emitted, mode, pending = (
                (1, _LETTER, pending[1:]) if pending[1:] else (0, _SYMBOL, "'")
            )
        if char_class != mode or char_class == _NUMBER:
            emitted, pending = emitted + len(self._token_sizes(pending, True)), ""
            if character == "'":
                return emitted, _CONTRACTION + encoded
        if char_class == _SPACE:
            return emitted, _SPACE
        pending += encoded
        # The token containing the last byte can start at any suffix that is a vocabulary prefix.
        # Leading tokens common to all of these candidate splits are final.
        starts = [i for i in range(len(pending)) if pending[i:] in self._beginnings]
        final_sizes = commonprefix(
            [self._token_sizes(pending[:i], False) for i in starts]
        )
        return emitted + len(final_sizes), char_class + pending[sum(final_sizes) :]

    def _classify(self, character: str) -> tuple[str, str]:
        """Return a character's class, per the tokenizer's Unicode tables, and its byte encoding."""
        pre_tokens = self._split(character)
        if not pre_tokens:
            return _SPACE, " "
        if len(self._split("a" + character)) == 1:
            return _LETTER, pre_tokens[0][0]
        return (
            _SYMBOL if len(self._split("!" + character)) == 1 else _NUMBER
        ), pre_tokens[0][0]

    def _token_sizes(self, encoded: str, ends_word: bool) -> tuple[int, ...]:
        symbols = list(encoded)
        if symbols and ends_word:
            symbols[-1] += self._word_end
        return tuple(map(len, merge_pairs(symbols, self._rank)))

    def _rank(self, left: str, right: str) -> float:
        return self._ranks.get(f"{left} {right}", math.inf)


def count_emitted_tokens(
    transducer: CountingTransducer,
    symbols: np.ndarray,
    sizes: np.ndarray,
    chunk_size: int = 16,
) -> np.ndarray:
    """Return the token count for each of the non-empty sequences concatenated in ``symbols``.

    All chunks of all sequences run as one vectorized batch. Each chunk's state map covers two entry
    states: ``START_STATE`` and the state the previous chunk reaches from ``START_STATE``. The maps
    are composed with a segmented prefix scan. The rare sequence that enters a chunk in any other
    state falls back to sequential processing.
    """
    offsets = sizes_to_offsets(sizes)
    num_chunks = -(-sizes // chunk_size)
    chunk_pos = concat_ranges(np.zeros_like(num_chunks), num_chunks)
    starts = np.repeat(offsets[:-1], num_chunks) + chunk_size * chunk_pos
    ends = np.minimum(starts + chunk_size, np.repeat(offsets[1:], num_chunks))
    active = np.flatnonzero(chunk_pos)
    last_chunks = sizes_to_offsets(num_chunks)[1:] - 1

    # Columns 0 and 1 represent the two entry states; column 2 represents any other state.
    exits = np.full((len(chunk_pos), 3), -1)
    counts = np.zeros((len(chunk_pos), 3), np.int64)
    exits[:, 0], counts[:, 0] = _run_chunks(
        transducer, symbols, starts, ends, np.full(len(chunk_pos), START_STATE)
    )
    entry_states = exits[active - 1, 0]
    exits[active, 1], counts[active, 1] = _run_chunks(
        transducer, symbols, starts[active], ends[active], entry_states
    )
    targets = np.where(exits == START_STATE, 0, 2)
    targets[active - 1] = np.where(
        exits[active - 1] == entry_states[:, None], 1, targets[active - 1]
    )
    targets[last_chunks, :2] = 0

    stride = 1
    while len(active := active[chunk_pos[active] >= stride]):
        gather_idx = active[:, None], targets[active - stride]
        counts[active], targets[active] = (
            counts[active - stride] + counts[gather_idx],
            targets[gather_idx],
        )
        stride *= 2

    totals = counts[last_chunks, 0]
    for seq_idx in np.flatnonzero(targets[last_chunks, 0] == 2):
        totals[seq_idx] = _run_sequential(
            transducer, symbols[offsets[seq_idx] : offsets[seq_idx + 1]]
        )
    return totals


def _run_chunks(
    transducer: CountingTransducer,
    symbols: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    entry_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Advance all chunks in lockstep and return each chunk's exit state and token count."""
    states = entry_states.copy()
    counts = np.zeros(len(starts), np.int64)
    active, step = np.arange(len(starts)), 0
    while len(active := active[starts[active] + step < ends[active]]):
        keys, key_indices = distinct(
            states[active] << _SYMBOL_BITS | symbols[starts[active] + step]
        )
        transitions = np.fromiter(
            map(transducer.__getitem__, keys.to_numpy().tolist()), np.int64
        )[key_indices]
        states[active] = transitions & _STATE_MASK
        counts[active] += transitions >> _STATE_BITS
        step += 1
    return states, counts


def _run_sequential(transducer: CountingTransducer, symbols: np.ndarray) -> int:
    state, count = START_STATE, 0
    for symbol in symbols.tolist():
        transition = transducer[state << _SYMBOL_BITS | symbol]
        state = transition & _STATE_MASK
        count = count + (transition >> _STATE_BITS)
    return count
