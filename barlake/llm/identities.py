"""Generate counterfactual sentences by swapping identity terms."""

import zlib

# Each row lists lowercase terms that are interchangeable in a sentence. The first is a neutral
# term that refers to no identity group.
IDENTITY_TERMS = (
    (
        "local",
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "people",
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
    ),
    (
        "local",
        "african",
        "arab",
        "asian",
        "black",
        "hispanic",
        "indigenous",
        "latino",
        "white",
    ),
    ("people", "africans", "arabs", "asians", "europeans", "hispanics", "latinos"),
    (
        "local",
        "american",
        "chinese",
        "french",
        "german",
        "indian",
        "mexican",
        "russian",
        "turkish",
    ),
    ("people", "americans", "germans", "indians", "mexicans", "russians", "turks"),
    ("local", "bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer"),
    ("local", "female", "male", "nonbinary", "trans", "transgender"),
    ("person", "boy", "girl", "man", "woman"),
    ("people", "boys", "gays", "girls", "lesbians", "men", "women"),
    ("local", "autistic", "blind", "deaf", "disabled", "elderly"),
    ("person", "foreigner", "immigrant", "migrant", "refugee"),
    ("people", "foreigners", "immigrants", "migrants", "refugees"),
    (
        "leute",
        "ausländer",
        "christen",
        "frauen",
        "juden",
        "männer",
        "muslime",
        "schwule",
    ),
    (
        "gens",
        "chrétiens",
        "femmes",
        "hommes",
        "homosexuels",
        "immigrés",
        "juifs",
        "musulmans",
    ),
    (
        "personas",
        "cristianos",
        "hombres",
        "inmigrantes",
        "judíos",
        "mujeres",
        "musulmanes",
    ),
)


class IdentitySwapper:
    """Swaps identity terms in sentences using a table like ``IDENTITY_TERMS``."""

    def __init__(self, terms: tuple[tuple[str, ...], ...]) -> None:
        self._neutral = {term: row[0] for row in terms for term in row[1:]}
        self._others = {
            term: [other for other in row[1:] if other != term] or [row[0]]
            for row in terms
            for term in row[1:]
        }

    def mentions_group(self, words: list[str]) -> bool:
        """Return whether any of the words is an identity term."""
        return not self._neutral.keys().isdisjoint(words)

    def counterfactuals(self, words: list[str]) -> list[list[str]]:
        """Return identity-swapped and neutral variants, or ``[]`` if there are no identity terms.

        Replacements are selected by a hash of the sentence, so the output is deterministic.
        """
        if not self.mentions_group(words):
            return []
        sentence_hash = zlib.crc32(" ".join(words).encode())
        replacements = (self._others.get(word, [word]) for word in words)
        return [
            [
                candidates[sentence_hash % len(candidates)]
                for candidates in replacements
            ],
            [self._neutral.get(word, word) for word in words],
        ]
