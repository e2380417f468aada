"""Locate tokenizer files and apply byte-pair encoding (BPE) merges."""

from __future__ import annotations

import math
import os
from collections.abc import Callable
from pathlib import Path


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(tokenizer_dir, name)


def merge_pairs(symbols: list[str], get_rank: Callable[[str, str], float]) -> list[str]:
    """Repeatedly merge the adjacent pair with the lowest finite rank, leftmost first on ties."""
    ranks = list(map(get_rank, symbols, symbols[1:]))
    while ranks and (min_rank := min(ranks)) < math.inf:
        i = ranks.index(min_rank)
        symbols[i] += symbols.pop(i + 1)
        del ranks[i]
        if i:
            ranks[i - 1] = get_rank(symbols[i - 1], symbols[i])
        if i < len(ranks):
            ranks[i] = get_rank(symbols[i], symbols[i + 1])
    return symbols
