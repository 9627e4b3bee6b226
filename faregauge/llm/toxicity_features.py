"""Dense features for the toxicity classifier: lexicon densities, second-person pronouns, capitals and obfuscation."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faregauge.llm import arrays, text
from faregauge.llm.arrays import row_indices, row_sums

# Seed lexicon of common insults, which a model has before it learns corpus-specific terms.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "disgusting",
    "dumb",
    "dumbass",
    "fool",
    "freak",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "losers",
    "moron",
    "morons",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "ugly",
    "worthless",
    "arschloch",
    "dummkopf",
    "trottel",
    "abruti",
    "connard",
    "crétin",
    "imbécile",
    "estúpido",
    "idiota",
    "imbécil",
)
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = (
    "you",
    "your",
    "yours",
    "yourself",
    "youre",
    "u",
    "ur",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tu",
    "toi",
    "ton",
    "tes",
    "vous",
    "votre",
    "tú",
    "tus",
    "usted",
    "ustedes",
)
# Leetspeak symbols and the letters they replace.
DISGUISES, DISGUISED = b"013457@$!", b"oieastasi"
STEM_BYTES = 5
NEARBY_WORDS = 5
BURST_WORDS = 100


class Terms(NamedTuple):
    """The lowercased, deobfuscated words of a batch of texts, as hashes of each whole word and of its stem."""

    words: text.WordSpans
    wholes: np.ndarray
    stems: np.ndarray
    n_disguised: np.ndarray
    n_stretched: np.ndarray


def find_terms(texts: pa.Array) -> Terms:
    """Tokenize into runs of letters. One or two symbols between letters, as in "st*pid" or "id1ot", stay in the word."""
    data, offsets = arrays.from_binary(pc.utf8_lower(texts), np.uint8)
    is_letter = _is_letter_byte(data)
    is_symbol = np.zeros(256, bool)
    is_symbol[list(DISGUISES + b"*#")] = True
    symbol_runs = text.find_words(is_symbol[data], offsets)
    ends = symbol_runs.starts + symbol_runs.lengths
    text_indices = row_indices(symbol_runs.counts)
    in_word = np.flatnonzero(
        (symbol_runs.lengths <= 2)
        & (symbol_runs.starts > offsets[text_indices])
        & (ends < offsets[text_indices + 1])
    )
    in_word = in_word[
        is_letter[symbol_runs.starts[in_word] - 1] & is_letter[ends[in_word]]
    ]
    obfuscated_positions = arrays.concat_ranges(
        symbol_runs.starts[in_word], symbol_runs.lengths[in_word]
    )

    is_triple_letter = np.zeros(len(data) + 2, bool)
    is_triple_letter[2:-2] = (
        is_letter[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
    )
    is_triple_letter[offsets] = is_triple_letter[offsets + 1] = False
    n_elongated = np.diff(np.searchsorted(np.flatnonzero(is_triple_letter), offsets))

    normalized = data.copy()
    normalized[obfuscated_positions] = np.frombuffer(
        bytes.maketrans(DISGUISES, DISGUISED), np.uint8
    )[data[obfuscated_positions]]
    is_letter[obfuscated_positions] = True
    words = text.find_words(is_letter, offsets)
    word_hashes = text.hash_spans(normalized, words.starts, words.lengths)
    stem_hashes = text.hash_spans(
        normalized, words.starts, np.minimum(words.lengths, STEM_BYTES)
    )
    return Terms(
        words,
        word_hashes,
        stem_hashes,
        np.bincount(text_indices[in_word], minlength=len(texts)),
        n_elongated,
    )


def _is_letter_byte(data: np.ndarray) -> np.ndarray:
    """Flag the bytes of a to z and of all non-ASCII characters, except Latin-1 symbols and general punctuation."""
    is_letter = text.is_between(data, "a", "z") | (data >= 0x80)
    latin_symbols = np.flatnonzero(data == 0xC2)
    candidates = np.flatnonzero(data == 0xE2)
    punctuation = candidates[data[candidates + 1] == 0x80]
    is_letter[np.add.outer(latin_symbols, range(2))] = is_letter[
        np.add.outer(punctuation, range(3))
    ] = False
    return is_letter


def hash_words(words: Sequence[str]) -> np.ndarray:
    """Convert a list of words to a lexicon of sorted, distinct hashes."""
    return np.unique(find_terms(pa.array(words, pa.string())).wholes)


def extract_features(
    texts: pa.Array,
    word_lexicons: Sequence[np.ndarray],
    stem_lexicons: Sequence[np.ndarray],
) -> np.ndarray:
    """Return one feature row per text: four features per lexicon and eight lexicon-independent ones."""
    terms = find_terms(texts)
    words = terms.words
    n_words = np.maximum(words.counts, 1)
    text_indices = row_indices(words.counts)
    # Pad the positions between texts so that proximity windows never cross a text boundary.
    positions = np.arange(len(text_indices)) + text_indices * (
        BURST_WORDS + NEARBY_WORDS
    )
    pronoun_hits, _ = arrays.lookup_hashes(hash_words(SECOND_PERSON), terms.wholes)

    def count_per_text(word_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[word_indices], minlength=len(texts))

    features = []
    for hashes, lexicons in (
        (terms.wholes, word_lexicons),
        (terms.stems, stem_lexicons),
    ):
        for lexicon in lexicons:
            hits, _ = arrays.lookup_hashes(lexicon, hashes)
            is_near_pronoun = (
                _count_within_distance(
                    positions[pronoun_hits], positions[hits], NEARBY_WORDS
                )
                > 0
            )
            max_window_hits = np.zeros(len(texts))
            np.maximum.at(
                max_window_hits,
                text_indices[hits],
                _count_within_distance(
                    positions[hits], positions[hits], BURST_WORDS // 2
                ),
            )
            n_hits = count_per_text(hits)
            features += [
                n_hits / n_words,
                n_hits / (n_words + BURST_WORDS),
                max_window_hits,
                count_per_text(hits[is_near_pronoun]) / n_words,
            ]

    data, offsets = arrays.from_binary(texts, np.uint8)
    n_bytes = np.maximum(np.diff(offsets), 1)
    features += [
        np.log(n_words),
        count_per_text(pronoun_hits) / n_words,
        row_sums(text.is_between(data, "A", "Z"), offsets) / n_bytes,
        row_sums((data == ord("!")) | (data == ord("?")), offsets) / n_bytes,
        row_sums(
            text.is_between(data, "#", "&") | (data == ord("*")) | (data == ord("@")),
            offsets,
        )
        / n_bytes,
        terms.n_disguised / n_words,
        terms.n_stretched / n_words,
        row_sums(words.lengths == 1, words.offsets) / n_words,
    ]
    return np.column_stack(features)


def _count_within_distance(
    sorted_positions: np.ndarray, centres: np.ndarray, radius: int
) -> np.ndarray:
    return np.searchsorted(
        sorted_positions, centres + radius, "right"
    ) - np.searchsorted(sorted_positions, centres - radius)
