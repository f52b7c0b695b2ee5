"""Dense document-level features for the toxicity classifier.

Each distinct word in a batch of a few megabytes is processed once; the rest is vectorized counting.
"""

import re
import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.arrays import list_offsets, to_utf8_bytes

# A lexicon maps terms to these grades. A term is either a word prefix or a whole word
# followed by a space.
SUSPECT, ABUSIVE, LISTED = 1, 2, 3
STEM_LENGTHS = range(4, 10)

# Common insults in English, German, French and Spanish. Their weight is learned from the labels.
INSULTS = """
    asshole bastard bitch clown coward creep cretin disgusting dumb dumbass filth fool freak fuck
    fucker fucking garbage idiot idiotic idiots imbecile jerk liar loser losers moron morons
    pathetic scum scumbag shit stupid trash ugly useless vile worthless
    abschaum arschloch blöd depp dumm dummkopf mistkerl trottel versager vollidiot
    abruti connard connasse crétin débile imbécile minable ordure salaud salope
    basura cabrón estúpida estúpido gilipollas idiota imbécil inútil payaso pendejo
""".split()
# Second-person words in the same languages.
SECOND_PERSON = """
    you your youre yours yourself yourselves u ur
    du dich dir dein deine euch euer
    tu toi ton tes vous votre
    tú tus usted ustedes vosotros eres
""".split()
# Undo leetspeak substitutions and remove separators inserted between letters to evade filters.
_DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_*'’\u200b\u00ad")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")
_OBFUSCATION_PATTERN = (
    r"\pL[013457@$!*._\x{200b}\x{ad}]+\pL|^[013457@$]\pL{3}|\pL-\pL-|"
    + "|".join(letter * 3 for letter in string.ascii_lowercase)
)
_DELIMITERS = b',;:?"()[]{}<>/\\|=&'
_DELIMITERS_TO_SPACES = bytes.maketrans(_DELIMITERS, b" " * len(_DELIMITERS))
_STRIP_CHARS = ".!'`*_-~#^+¡¿«»“”„‘’…"
_NEARBY_WORDS = 4

FEATURES = (
    "log_words",
    "listed_density",
    "abusive_count",
    "abusive_density",
    "suspect_count",
    "suspect_density",
    "second_person_density",
    "addressed_count",
    "address_closeness",
    "capital_rate",
    "shouted_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_abuse_count",
)


class NormalizedWords:
    """The lowercased, deobfuscated words of a batch of non-null texts."""

    def __init__(self, texts: pa.Array):
        self.raw = to_utf8_bytes(texts)
        space_delimited = pa.array(
            [text.translate(_DELIMITERS_TO_SPACES) for text in self.raw], pa.binary()
        )
        tokens = pc.ascii_split_whitespace(space_delimited.view(pa.string()))
        dict_encoded = tokens.flatten().dictionary_encode()
        trimmed = pc.utf8_trim(dict_encoded.dictionary, _STRIP_CHARS)
        lengths = pc.binary_length(trimmed).to_numpy()
        lower = pc.utf8_lower(trimmed)
        self.is_shouted = np.asarray(pc.utf8_is_upper(trimmed)) & (lengths > 1)
        self.is_disguised = np.asarray(
            pc.match_substring_regex(lower, _OBFUSCATION_PATTERN)
        )
        needs_cleanup = self.is_disguised | ~np.asarray(pc.utf8_is_alnum(lower))
        deobfuscated = [
            _REPEATED_CHAR_PATTERN.sub(r"\1", word.translate(_DEOBFUSCATION_TABLE))
            for word in lower.filter(needs_cleanup).to_pylist()
        ]
        self.distinct = pc.replace_with_mask(
            lower, pa.array(needs_cleanup), pa.array(deobfuscated, pa.string())
        )
        codes = dict_encoded.indices.to_numpy()
        non_empty = np.flatnonzero((lengths > 0)[codes])
        self.codes = codes[non_empty]
        self.offsets = np.searchsorted(non_empty, list_offsets(tokens))

    def lists(self) -> pa.Array:
        """Return each text's words in order."""
        offsets = self.offsets.astype(np.int32)
        return pa.ListArray.from_arrays(offsets, self.distinct.take(self.codes))

    def features(self, lexicon: Mapping[str, int]) -> np.ndarray:
        """Return a matrix with one row per text and the columns in :data:`FEATURES`."""
        grades = self._grades(lexicon)
        n_words = np.diff(self.offsets)
        per_word = 1 / np.maximum(n_words, 1)
        abusive_count = self._count(self._places(grades >= ABUSIVE))
        suspect_positions = self._places(grades > 0)
        second_person_positions = self._places(
            np.asarray(pc.is_in(self.distinct, pa.array(SECOND_PERSON)))
        )
        distances = self._gaps(suspect_positions, second_person_positions)
        proximity = np.zeros(len(n_words))
        np.maximum.at(
            proximity, self._text_of(suspect_positions), 1 / np.maximum(distances, 1)
        )
        columns = {
            "log_words": np.log1p(n_words),
            "listed_density": self._count(self._places(grades >= LISTED)) * per_word,
            "abusive_count": abusive_count,
            "abusive_density": abusive_count * per_word,
            "suspect_count": self._count(suspect_positions),
            "suspect_density": self._count(suspect_positions) * per_word,
            "second_person_density": self._count(second_person_positions) * per_word,
            "addressed_count": self._count(
                suspect_positions[distances <= _NEARBY_WORDS]
            ),
            "address_closeness": proximity,
            "capital_rate": self._share(string.ascii_uppercase),
            "shouted_rate": self._count(self._places(self.is_shouted)) * per_word,
            "punctuation_rate": self._share(string.punctuation),
            "exclamation_rate": self._share("!?"),
            "obfuscation_rate": self._count(self._places(self.is_disguised)) * per_word,
            "obfuscated_abuse_count": self._count(
                self._places(self.is_disguised & (grades > 0))
            ),
        }
        return np.column_stack([columns[name] for name in FEATURES])

    def _grades(self, lexicon: Mapping[str, int]) -> np.ndarray:
        min_stem_length = STEM_LENGTHS[0]
        padded_words = pc.binary_join_element_wise(self.distinct, "", " ")
        prefixes = pa.array({term[:min_stem_length] for term in lexicon}, pa.string())
        is_candidate = np.asarray(
            pc.is_in(
                pc.utf8_slice_codeunits(padded_words, 0, min_stem_length), prefixes
            )
        )
        grades = np.zeros(len(padded_words), np.int8)
        grades[is_candidate] = [
            max(lexicon.get(word[:length], 0) for length in (*STEM_LENGTHS, None))
            for word in padded_words.filter(is_candidate).to_pylist()
        ]
        return grades

    def _places(self, word_mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(word_mask[self.codes])

    def _count(self, positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, self.offsets))

    def _text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def _gaps(self, positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return each position's word distance to the nearest target in its text, or infinity."""
        padded_targets = np.concatenate([[-np.inf], targets, [np.inf]])
        neighbours = padded_targets[np.searchsorted(targets, positions) + [[0], [1]]]
        is_same_text = self._text_of(neighbours) == self._text_of(positions)
        return np.where(is_same_text, np.abs(neighbours - positions), np.inf).min(
            axis=0
        )

    def _share(self, characters: str) -> np.ndarray:
        target_bytes = characters.encode()
        return np.array(
            [
                1 - len(t.translate(None, target_bytes)) / len(t) if t else 0
                for t in self.raw
            ]
        )
