"""Dense features for abuse detection: lexicon hits, second-person targeting, caps and obfuscation."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from opslake.llm.words import Words, distinct, pack, unpack

# Common insults in English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch clown cretin disgusting dumb dumbass filth fool fuck fucking garbage idiot
    idiots imbecile jerk loser losers moron morons pathetic scum scumbag shit stupid trash ugly vile
    worthless
    abschaum arschloch depp dumm dummkopf erbärmlich trottel versager vollidiot widerlich
    abruti connard crétin débile imbécile minable ordure salaud
    asqueroso basura cabrón escoria estúpido gilipollas idiota imbécil
""".split()

# Second-person pronouns in the same languages.
SECOND_PERSON = """
    you you're your yours yourself
    dein deine dich dir du euch
    toi ton tu votre vous
    tú usted vosotros
""".split()

# Maps leetspeak characters to the letters they replace.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)

# Learned lexicons hold whole words and stems of these lengths, which also cover unseen inflections.
STEM_LENGTHS = (None, 5, 7)

_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"
_REPEATED_LETTER_PATTERN = "|".join(3 * letter for letter in string.ascii_lowercase)
_PRONOUN_WINDOW_WORDS = 5
_HIGH_CONFIDENCE_WEIGHT = 0.6


@dataclass(frozen=True)
class Lexicon:
    """``terms`` with ``weights`` from 0 to 1, matched on words truncated to ``stem`` characters."""

    terms: pa.StringArray
    weights: np.ndarray
    stem: int | None = None

    def weigh(self, words: pa.StringArray) -> np.ndarray:
        """Return the weight of each word, or 0 if it is not in the lexicon."""
        indices = pc.index_in(
            truncate_to_stems(words, self.stem), self.terms
        ).fill_null(-1)
        return np.append(self.weights, 0.0)[indices.to_numpy()]


SEED_LEXICON = Lexicon(pa.array(INSULTS), np.ones(len(INSULTS)))


class Tokens:
    """Dictionary-encoded tokens of a text batch: ``places`` indexes the distinct ``spellings``."""

    def __init__(self, texts: pa.StringArray):
        self.words = Words.split(texts)
        self.owners = self.words.owners()
        self.spellings, self.places = distinct(self.words.strings())
        self.bare = pc.utf8_trim(pc.utf8_lower(self.spellings), _PUNCTUATION)
        data, offsets = unpack(self.bare)
        self.forms = pack(_LEETSPEAK_TABLE.take(data), offsets, pa.string())

    def rate(self, vocab_mask: pa.BooleanArray | np.ndarray) -> np.ndarray:
        """Return the fraction of each text's tokens whose spelling is selected by ``vocab_mask``."""
        text_indices = self.owners[self.occurrences(vocab_mask)]
        return np.bincount(text_indices, minlength=len(self.sizes)) / self.sizes

    def occurrences(self, vocab_mask: pa.BooleanArray | np.ndarray) -> np.ndarray:
        """Return the positions of the tokens whose spelling is selected by ``vocab_mask``."""
        return np.flatnonzero(np.asarray(vocab_mask).take(self.places))

    @property
    def sizes(self) -> np.ndarray:
        """The token count of each text, with a minimum of 1."""
        return np.maximum(self.words.counts, 1)


def truncate_to_stems(words: pa.StringArray, length: int | None) -> pa.StringArray:
    """Truncate each word to ``length`` characters, or leave it unchanged if ``length`` is None."""
    return words if length is None else pc.utf8_slice_codeunits(words, 0, length)


def dense_features(texts: pa.StringArray, learned: list[Lexicon]) -> np.ndarray:
    """Return one feature row per text. A text without tokens gets all zeros."""
    tokens = Tokens(texts)
    weights = [lexicon.weigh(tokens.forms) for lexicon in (SEED_LEXICON, *learned)]
    max_weights = np.max(weights, axis=0)
    is_second_person = pc.is_in(tokens.bare, pa.array(SECOND_PERSON))
    is_obfuscated = pc.match_substring_regex(tokens.bare, r"[a-z][0-9@$!*#._]+[a-z]")
    return np.column_stack(
        [
            *(
                column
                for w in (*weights, max_weights)
                for column in _compute_lexicon_features(tokens, w)
            ),
            tokens.rate(is_second_person),
            _count_second_person_hits(tokens, max_weights > 0, is_second_person)
            / tokens.sizes,
            tokens.rate(pc.utf8_is_upper(tokens.spellings)),
            tokens.rate(pc.ends_with(tokens.spellings, "!")),
            tokens.rate(pc.ends_with(tokens.spellings, "?")),
            tokens.rate(is_obfuscated),
            tokens.rate(np.asarray(is_obfuscated) & (max_weights > 0)),
            tokens.rate(
                pc.match_substring_regex(tokens.bare, _REPEATED_LETTER_PATTERN)
            ),
            np.log1p(tokens.words.counts),
        ]
    )


def _compute_lexicon_features(tokens: Tokens, weights: np.ndarray) -> list[np.ndarray]:
    """Compute four lexicon features per text.

    In order: the weighted hit rate, the high-confidence hit rate, the number of distinct
    high-confidence hits and the maximum weight.
    """
    hits = tokens.occurrences(weights > 0)
    text_indices = tokens.owners[hits]
    hit_weights = weights[tokens.places[hits]]
    num_texts = len(tokens.sizes)
    is_confident = hit_weights >= _HIGH_CONFIDENCE_WEIGHT
    distinct_hit_texts = (
        np.unique(text_indices[is_confident] << 32 | tokens.places[hits[is_confident]])
        >> 32
    )
    max_weights = np.zeros(num_texts)
    np.maximum.at(max_weights, text_indices, hit_weights)
    return [
        np.bincount(text_indices, hit_weights**2, num_texts) / tokens.sizes,
        np.bincount(text_indices, is_confident, num_texts) / tokens.sizes,
        np.bincount(distinct_hit_texts, minlength=num_texts),
        max_weights,
    ]


def _count_second_person_hits(
    tokens: Tokens, in_lexicon: np.ndarray, is_second_person: pa.BooleanArray
) -> np.ndarray:
    """Count each text's lexicon hits that have a second-person pronoun nearby."""
    hits = tokens.occurrences(in_lexicon)
    pronouns = tokens.occurrences(is_second_person)
    text_indices = tokens.owners[hits]
    bounds = tokens.words.bounds
    window_start = np.maximum(hits - _PRONOUN_WINDOW_WORDS, bounds[text_indices])
    window_end = np.minimum(hits + _PRONOUN_WINDOW_WORDS + 1, bounds[text_indices + 1])
    has_pronoun = np.searchsorted(pronouns, window_end) > np.searchsorted(
        pronouns, window_start
    )
    return np.bincount(text_indices, has_pronoun, len(tokens.sizes))
