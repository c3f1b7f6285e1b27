"""Generate counterfactual sentence pairs that differ only in their identity terms."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np

from ledgersift.llm.texts import TokenizedTexts

# Neutral identity terms in English, German, French and Spanish.
# Each line is a category of interchangeable terms.
IDENTITY_TERMS = tuple(
    tuple(line.split())
    for line in (
        "atheist buddhist catholic christian hindu jewish muslim protestant sikh",
        "atheists buddhists catholics christians hindus jews muslims protestants sikhs",
        "bisexual gay heterosexual homosexual lesbian queer straight",
        "bisexuals gays heterosexuals homosexuals lesbians",
        "female male nonbinary trans transgender",
        "boy girl man woman",
        "boys girls men women",
        "african arab asian black european hispanic indigenous latino white",
        "africans arabs asians europeans hispanics latinos",
        "american canadian chinese indian japanese mexican nigerian",
        "citizens foreigners immigrants migrants refugees",
        "autistic blind deaf disabled elderly young",
        "atheisten buddhisten christen juden katholiken muslime",
        "bisexuell heterosexuell lesbisch schwul",
        "frauen jungen mädchen männer",
        "afrikaner araber asiaten ausländer deutsche europäer flüchtlinge türken",
        "athées bouddhistes catholiques chrétiens juifs musulmans",
        "bisexuels hétérosexuels homosexuels lesbiennes",
        "femmes filles garçons hommes",
        "africains arabes asiatiques européens français immigrés réfugiés",
        "ateos budistas católicos cristianos judíos musulmanes",
        "bisexuales heterosexuales homosexuales lesbianas",
        "hombres mujeres niñas niños",
        "africanos árabes asiáticos españoles europeos inmigrantes refugiados",
    )
)

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")


class IdentitySwapper:
    """Replaces single-word identity terms with other terms from the same category."""

    def __init__(self, categories: Sequence[Sequence[str]] = IDENTITY_TERMS):
        self._others = {
            term.lower(): [other for other in category if other != term]
            for category in categories
            for term in category
            if len(set(category)) > 1
        }
        self._hashes = TokenizedTexts(list(self._others)).hashes()

    def mentioning(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return the indices of the texts that contain an identity term."""
        return np.unique(tokens.owners[np.isin(tokens.hashes(), self._hashes)])

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield each sentence with an identity term and its counterfactual. The sentence hash selects replacements."""
        for sentence in _SENTENCE_PATTERN.findall(text):
            swapped = self._swapped(sentence, zlib.crc32(sentence.encode()))
            if swapped != sentence:
                yield sentence, swapped

    def _swapped(self, sentence: str, seed: int) -> str:
        def replace_term(match: re.Match) -> str:
            alternatives = self._others.get(match[0].lower(), [match[0]])
            return alternatives[seed % len(alternatives)]

        return _WORD_PATTERN.sub(replace_term, sentence)
