"""Test helpers to generate synthetic text and tokenize it the same way as the operators."""

import re
from random import Random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sa",
    "vo",
    "ne",
    "dri",
    "pa",
    "gul",
    "shi",
    "fe",
    "zo",
    "bar",
    "qui",
]
_COMMON_WORDS = {
    "en": ["the", "the", "the", "of", "of", "and", "to", "in", "is", "that"],
    "de": ["der", "der", "die", "die", "und", "von", "zu", "das", "mit", "sich"],
}


def make_text(
    seed: int, length: int, lang: str = "en", stopword_ratio: float = 0.35
) -> str:
    """Generate `length` words in 12-word sentences, of which about `stopword_ratio` are stopwords of `lang`."""
    rng = Random(seed)

    def make_word() -> str:
        is_stopword = rng.random() < stopword_ratio
        return (
            rng.choice(_COMMON_WORDS[lang])
            if is_stopword
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    sentences = (
        [make_word() for _ in range(min(12, length - start))]
        for start in range(0, length, 12)
    )
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
