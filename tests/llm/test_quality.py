"""Tests for quality filtering, with counts and distances checked against pure Python. Low-quality texts are synthetic."""

from collections import Counter
from math import log2, sqrt
from random import Random

import pytest

from tests.llm.texts import make_text, words_of
from tillhouse.llm import columns
from tillhouse.llm.quality import evaluate_quality, build_language_profiles
from tillhouse.llm.queries import document_quality, read_table

EDGE_CASES = {
    "null": (None, "en", False),
    "empty": ("", "en", False),
    "short": (make_text(1, 19), "en", False),
    "guarded": (
        "A1 B2 C3 D4 E5 F6 G7 H8 I9 J0 K1 L2 M3 N4 O5 P6 Q7 R8 S9 T0",
        "en",
        True,
    ),
    "long": (make_text(2, 60_000), "en", True),
    "one word": ("spam " * 5000, "en", False),
    "lines": (
        f"{make_text(3, 200)}\nagain 🙂\n \n \nagain 🙂\nagain 🙂\r\n \n ",
        "en",
        True,
    ),
    "passage twice": (
        f"{make_text(4, 12)} {make_text(5, 100)} {make_text(4, 12)}",
        "en",
        True,
    ),
    "overlaps": (" ".join(Random(0).choices("ab", k=60)), "en", False),
    "shouting": (make_text(6, 200).upper(), "en", False),
    "symbols": (make_text(7, 200).replace(" ", " <#> "), "en", False),
    "keywords": (
        " ".join(word for word in make_text(8, 600).split() if len(word) > 5),
        "en",
        False,
    ),
    "wrong language": (make_text(9, 300, "de"), "en", False),
    "no language": (make_text(9, 300, "de"), None, True),
    "junk without language": (make_text(6, 200).upper(), None, False),
    "rare language": (make_text(6, 200).upper(), "xx", True),
}


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (f"{lang} {seed}", make_text(seed, seed, lang), lang)
        for lang in ("en", "de")
        for seed in range(100, 400, 5)
    ]
    rows += [
        ("flood", f"{'buy CHEAP pills $$$ ' * 30}{i % 50}", "en") for i in range(200)
    ]
    rows += [(name, *case[:2]) for name, case in EDGE_CASES.items()]
    docs = spark.createDataFrame(
        rows, "row string, text string, lang string"
    ).selectExpr("*", "1 kept", "2 label")
    profiles = build_language_profiles(docs)
    return {row.lang: row for row in profiles.collect()}, evaluate_quality(
        docs, profiles
    ).collect()


def compute_expected_counts(text):
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = list(zip(*(words[start:] for start in range(8))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_base_counts_match_brute_force(corpus):
    for row in corpus[1]:
        actual = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert actual == compute_expected_counts(row.text or ""), row.row
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )


def test_word_distance_matches_brute_force(corpus):
    profiles, rows = corpus
    for row in (row for row in rows if row.word_distance is not None):
        profile, words = profiles[row.reference_lang], words_of(row.text)
        frequencies = [words.count(word) / len(words) for word in profile.common_words]
        pairs = zip([*frequencies, max(1 - sum(frequencies), 0)], profile.word_shares)
        js_divergence = (
            sum(p * log2(2 * p / sum(pair)) for pair in pairs for p in pair if p) / 2
        )
        assert row.word_distance == pytest.approx(sqrt(js_divergence))


def test_drops_low_quality_text_and_keeps_prose_despite_many_duplicates(corpus):
    profiles, rows = corpus
    assert profiles.keys() == {"en", "de"} and profiles["en"].common_words[:2] == [
        "the",
        "of",
    ]
    assert {row.row: row.kept for row in rows if row.row in EDGE_CASES} == {
        name: case[2] for name, case in EDGE_CASES.items()
    }
    assert Counter(
        (row.row == "flood", row.kept, row.label)
        for row in rows
        if row.row not in EDGE_CASES
    ) == {
        (False, True, 2): 120,
        (True, False, 2): 200,
    }


@pytest.mark.parametrize("common_share", [0.2, 0.35])
def test_drops_keyword_lists_and_wrong_language_text_at_any_length(spark, common_share):
    rows = [
        ("prose", make_text(seed, seed, "en", common_share))
        for seed in range(40, 400, 3)
    ]
    for length in (35, 60, 150, 1000, 5000):
        rows.append(("keywords", make_text(length, length, "en", 0)))
        rows.append(("German", make_text(length, length, "de", common_share)))
    docs = spark.createDataFrame(rows, "kind string, text string").selectExpr(
        "*", "'en' lang"
    )
    results = evaluate_quality(
        docs, build_language_profiles(docs.filter("kind = 'prose'"))
    ).collect()
    assert Counter(row.kind for row in results if row.kept) == {"prose": 120}


@pytest.mark.parametrize(
    "prefix", ["", "ääx", "lengthy"], ids=["short words", "some long", "all long"]
)
def test_common_words_and_frequencies_match_brute_force(spark, prefix):
    texts = [
        " ".join(prefix + word for word in words_of(make_text(seed, 256)))
        for seed in range(30)
    ]
    word_counts = Counter(
        word for text in texts for word in words_of(text) if word.isalpha()
    )
    frequencies = [
        (word, word_counts[word] / (30 * 256))
        for word in sorted(word_counts, key=lambda word: (-word_counts[word], word))
    ]
    top_frequencies = dict(frequencies[:24])

    docs = spark.createDataFrame(
        [(text, "en") for text in texts], "text string, lang string"
    )
    (profile,) = build_language_profiles(docs).collect()
    assert profile.common_words == list(top_frequencies)
    assert profile.word_shares == pytest.approx(
        [*top_frequencies.values(), 1 - sum(top_frequencies.values())]
    )


def test_word_distance_is_zero_for_identical_distributions_over_many_common_words(
    spark,
):
    vocabulary = [
        f"{first}{second}"
        for first in "abcdefghij"
        for second in "abcdefghijklmnopqrsé"
    ]
    rows = [
        (" ".join(Random(seed).sample(vocabulary, 200)), "xx") for seed in range(20)
    ]
    docs = spark.createDataFrame(rows, "text string, lang string")
    results = evaluate_quality(
        docs, build_language_profiles(docs, common_words=200)
    ).collect()
    assert [row.word_distance for row in results] == pytest.approx([0] * 20, abs=1e-6)


def test_language_without_common_words_uses_character_statistics(spark):
    def make_cjk_text(seed: int) -> str:
        rng = Random(seed)
        return " ".join(
            "".join(map(chr, rng.sample(range(0x4E00, 0x5E00), 15))) + "。"
            for _ in range(seed)
        )

    rows = [(make_cjk_text(seed), "zh") for seed in range(30, 60)] + [
        (" ".join(f"#{n}#" for n in range(100)), "zh")
    ]
    docs = spark.createDataFrame(rows, "text string, lang string")
    profiles = build_language_profiles(docs)
    assert profiles.first().common_words == []
    assert [
        row.text for row in evaluate_quality(docs, profiles).collect() if not row.kept
    ] == [rows[-1][0]]


def test_null_language_text_matches_correct_profile_among_many(spark):
    def make_prefixed_text(letter: str, seed: int) -> str:
        return " ".join(letter + word for word in words_of(make_text(seed, 200 + seed)))

    letters = "abcdefghijkl"
    rows = [
        (make_prefixed_text(letter, seed), letter, None)
        for letter in letters
        for seed in range(25)
    ]
    rows += [
        (make_text(seed, 200 + seed).replace(" ", ", "), "without common words", None)
        for seed in range(30)
    ]
    rows += [(make_prefixed_text(letter, 99), None, letter) for letter in letters]
    docs = spark.createDataFrame(rows, "text string, lang string, actual string")
    results = evaluate_quality(
        docs.filter("lang IS NULL"), build_language_profiles(docs)
    ).collect()
    assert {row.actual: (row.reference_lang, row.kept) for row in results} == {
        lang: (lang, True) for lang in letters
    }


def test_splits_words_on_ascii_whitespace_only(spark):
    texts = [
        None,
        "",
        " \t\n",
        "a\tb\nc\vd\fe\rf  g ",
        "a\xa0b\x85c\u2028d\x1ce\x08f\x0eg \0",
    ]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    assert [
        words for (words,) in docs.select(columns.split_words(docs.text)).collect()
    ] == list(map(words_of, texts))


def test_quality_filter_agrees_with_sample_labels(spark, large_folder):
    labelled_df = document_quality(spark, large_folder).join(
        read_table(spark, large_folder, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        map(
            tuple,
            labelled_df.filter("NOT base_failed").select("quality", "kept").collect(),
        )
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.2 * confusion_matrix[0, False]
