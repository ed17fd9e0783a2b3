"""Dense document-level features for the toxicity classifier."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gondola.llm.arrays import to_list_array, lengths_to_offsets, split_words

# Predefined lists of common English abuse. Other languages and slang are covered by the learned lexicon.
# Words that are harmless and common in another language, such as the German article "die", are excluded.
WORD_LISTS = {
    "insult": """
        bastard clown coward creep cretin disgusting dumb fool freak idiot idiots imbecile jerk liar loser losers
        moron morons pathetic scum stupid trash ugly useless vermin worthless""".split(),
    "profanity": "ass asshole bitch bullshit crap damn fuck fucked fucker fucking piss shit slut whore".split(),
    "threat": "choke destroy hate hurt kill murder punch shoot strangle".split(),
}

# Second-person forms in English, French, Spanish and German.
SECOND_PERSON = "you your you're yourself u ur tu toi vous t\u00fa usted eres dich dir dein deine".split()

# Characters commonly substituted for letters to evade filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

# A learned term is either a whole word with a trailing space or a prefix of that string with one of these lengths.
STEM_LENGTHS = (3, 4, 5, 6, 7)

# Tiers of the learned lexicon, as (minimum log-likelihood ratio, minimum toxic rate).
# The highest-confidence tiers come first, because a tree picks the first of equally good features.
TIERS = ((200, 0.98), (40, 0.98), (40, 0.75), (12, 0.9), (12, 0.5), (5, 0.9), (5, 0.5))

PROXIMITY_WINDOW = 4

_EDGE_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~\u00a1\u00ab\u00bb\u00bf\u2018\u2019\u201c\u201d\u2026"
_OBFUSCATION_PATTERN = r"\pL[\d@$!*#%]+\pL|^(\pL[.*_-]){3}"
_HIT_KINDS = (*WORD_LISTS, *[f"learned_{tier}" for tier in range(len(TIERS))])
_STYLE_FEATURES = (
    "second_person",
    "capitals",
    "exclaimed",
    "questioned",
    "punctuated",
    "disguised",
)

FEATURE_NAMES = (
    *[f"{kind}_{measure}" for kind in _HIT_KINDS for measure in ("count", "density")],
    "addressed_hits",
    "disguised_hits",
    *[f"{style}_rate" for style in _STYLE_FEATURES],
)


@dataclass(frozen=True)
class Lexicon:
    """Learned terms; bit i of a term's ``tiers`` bitmask is set if it belongs to ``TIERS[i]``.

    ``chance`` is each tier's false positive rate: the fraction of words in clean texts that it matches.
    """

    terms: pa.Array
    tiers: np.ndarray
    chance: np.ndarray

    def tiers_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's tier bitmask, the bitwise OR over all terms that match it."""
        padded_words = pc.binary_join_element_wise(words, "", " ")
        terms = [
            padded_words,
            *[
                pc.utf8_slice_codeunits(padded_words, 0, length)
                for length in STEM_LENGTHS
            ],
        ]
        indices = (
            pc.index_in(pa.concat_arrays(terms), self.terms)
            .fill_null(len(self.terms))
            .to_numpy()
        )
        return np.bitwise_or.reduce(
            np.append(self.tiers, 0)[indices].reshape(len(terms), -1)
        )


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _normalize_tokens(tokens: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Trim punctuation, lowercase and deobfuscate tokens. Return the words and a mask of those that were obfuscated."""
    words = pc.utf8_lower(pc.utf8_trim(tokens, _EDGE_PUNCTUATION))
    has_non_alpha = pc.invert(pc.utf8_is_alpha(words))
    is_obfuscated = pc.replace_with_mask(
        has_non_alpha,
        has_non_alpha,
        pc.match_substring_regex(words.filter(has_non_alpha), _OBFUSCATION_PATTERN),
    )
    deobfuscated = pc.replace_substring_regex(words.filter(is_obfuscated), "[.*_-]", "")
    for symbol, letter in LEETSPEAK_MAP.items():
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    return pc.replace_with_mask(words, is_obfuscated, deobfuscated), is_obfuscated


def distinct_words(texts: pa.Array) -> pa.Array:
    """Return the distinct normalized words of each text. Texts must be non-null."""
    tokens, token_ids, text_ids = split_words(texts)
    words = _normalize_tokens(tokens)[0].dictionary_encode()
    pairs = np.sort(text_ids * len(tokens) + words.indices.to_numpy()[token_ids])
    text_ids, word_ids = np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], max(1, len(tokens))
    )
    return to_list_array(
        words.dictionary.take(word_ids),
        lengths_to_offsets(np.bincount(text_ids, minlength=len(texts))),
    )


def extract_text_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of ``FEATURE_NAMES`` per text, all zeros if it has no words. Texts must be non-null."""
    tokens, token_ids, text_ids = split_words(texts)
    words, is_obfuscated = _normalize_tokens(tokens)
    lengths = np.bincount(text_ids, minlength=len(texts))

    word_list_masks = [
        _to_numpy_mask(pc.is_in(words, pa.array(entries)))
        for entries in WORD_LISTS.values()
    ]
    tiers = np.where(np.any(word_list_masks, axis=0), 0, lexicon.tiers_of(words))
    hit_masks = word_list_masks + [tiers >> tier & 1 > 0 for tier in range(len(TIERS))]
    is_second_person = _to_numpy_mask(pc.is_in(words, pa.array(SECOND_PERSON)))
    style_masks = [
        is_second_person,
        _to_numpy_mask(pc.utf8_is_upper(tokens))
        & (_to_numpy_mask(pc.utf8_length(words)) > 1),
        _to_numpy_mask(pc.ends_with(tokens, "!")),
        _to_numpy_mask(pc.ends_with(tokens, "?")),
        ~_to_numpy_mask(pc.utf8_is_alnum(tokens)),
        _to_numpy_mask(is_obfuscated),
    ]

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids[indices], minlength=len(texts))

    hits = np.flatnonzero(np.any(hit_masks, axis=0)[token_ids])
    # Leave a gap between texts so that a proximity window never crosses a text boundary.
    positions = np.arange(len(text_ids)) + PROXIMITY_WINDOW * text_ids
    pronoun_positions = positions[is_second_person[token_ids]]
    window_bounds = [
        np.searchsorted(pronoun_positions, positions[hits] + offset)
        for offset in (-PROXIMITY_WINDOW, PROXIMITY_WINDOW + 1)
    ]

    counts = np.array(
        [count_per_text(hits[mask[token_ids[hits]]]) for mask in hit_masks], float
    )
    # Count learned terms only in excess of what a clean text of this length could match by chance. Word list
    # hits count towards every tier, so what the trees learn from them transfers to other languages.
    expected_hits = np.outer(lexicon.chance, lengths)
    excess_hits = np.maximum(
        counts[len(word_list_masks) :] - 2 * (expected_hits + np.sqrt(expected_hits)), 0
    )
    counts[len(word_list_masks) :] = excess_hits + counts[: len(word_list_masks)].sum(
        axis=0
    )
    columns = [
        *[
            measure
            for count in counts
            for measure in (count, count / np.maximum(lengths, 1))
        ],
        count_per_text(hits[window_bounds[1] > window_bounds[0]]),
        count_per_text(hits[_to_numpy_mask(is_obfuscated)[token_ids[hits]]]),
        *[
            count_per_text(np.flatnonzero(mask[token_ids])) / np.maximum(lengths, 1)
            for mask in style_masks
        ],
    ]
    return np.column_stack(columns).astype(float)
