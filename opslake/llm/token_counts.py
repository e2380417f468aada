"""Count tokens without materializing them, to plan training budgets and find overlong documents."""

from __future__ import annotations

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from opslake.llm.batches import map_texts
from opslake.llm.transducer import (
    SPLIT_PATTERN,
    CountingTransducer,
    count_emitted_tokens,
)
from opslake.llm.words import Words, distinct, segment_sums, unpack

# A worker resets its transition cache once it exceeds this many entries (about 100 MB).
_MAX_TRANSITIONS = 650_000


def count_tokens(docs: DataFrame, tokenizer_path: Path | str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, in one pass without a shuffle.

    ``tokenizer_path`` is the JSON file of a word-level BPE tokenizer that drops whitespace. Counts
    match the ``tokenizers`` library with no tokens added; a special token that appears in the text
    counts as one. Null and empty texts have zero bytes and zero tokens. Rows are counted
    independently, so null and duplicate ids are preserved.
    """
    counter_bc = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_path))

    def count_batch(texts: pa.StringArray) -> list:
        return [pc.binary_length(texts), counter_bc.value.count(texts)]

    return map_texts(docs, count_batch, "n_bytes long, n_tokens long")


class TokenCounter:
    """Counts tokens by normalizing each distinct word once and feeding it to the transducer."""

    def __init__(self, tokenizer_path: Path | str):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        if json.dumps(SPLIT_PATTERN) not in json.dumps(config["pre_tokenizer"]):
            raise ValueError(
                f"{tokenizer_path} does not split texts by {SPLIT_PATTERN}"
            )
        self._specials = [token["content"] for token in config["added_tokens"]]
        self._normalizer = Tokenizer.from_str(self._definition).normalizer

    @cached_property
    def _machine(self) -> CountingTransducer:
        return CountingTransducer(self._definition)

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Return the number of tokens in each text."""
        if len(self._machine) > _MAX_TRANSITIONS:
            self._machine.reset()
        words = Words.split(texts)
        vocabulary, word_indices = distinct(words.strings())
        counts = np.zeros(len(vocabulary), np.int64)
        for special_token in self._specials:
            counts += pc.count_substring(vocabulary, special_token).to_numpy()
            vocabulary = pc.replace_substring(vocabulary, special_token, " ")
        delimited = pc.binary_join_element_wise(self._normalized(vocabulary), "", " ")
        symbols = np.frombuffer(
            unpack(delimited)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        counts += count_emitted_tokens(
            self._machine, symbols, pc.utf8_length(delimited).to_numpy()
        )
        return segment_sums(counts[word_indices], words.bounds)

    def _normalized(self, words: pa.StringArray) -> pa.StringArray:
        """Normalize words. ASCII only changes case; others need the tokenizer's Unicode tables."""
        is_non_ascii = pc.invert(pc.string_is_ascii(words))
        non_ascii = words.filter(is_non_ascii).to_numpy(zero_copy_only=False)
        normalized = pa.array(
            list(map(self._normalizer.normalize_str, non_ascii)), pa.string()
        )
        folds_case = self._normalizer.normalize_str("A") == "a"
        return pc.replace_with_mask(
            pc.ascii_lower(words) if folds_case else words, is_non_ascii, normalized
        )
