"""Quality filters that compare each document with a reference profile of its language.

Prose has a stable distribution of character classes and common words. Menus, symbol-heavy text, all-caps
text and keyword lists do not, which shows as a large Jensen-Shannon distance from the language profile.
Evaluation takes a single scan, does not shuffle the texts, and uses only Spark SQL functions.
"""

from dataclasses import dataclass
from functools import partial
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import (
    expand_struct,
    bind_once,
    null_to_empty,
    total,
    split_words,
)
from tillhouse.llm.floods import with_duplicate_weights
from tillhouse.llm.rows import pack_columns, unpack_columns
from tillhouse.operators.latest import get_top_n_per_key
from tillhouse.storage.scratch import ScratchSpace, broadcast_if_small, materialize

# A character belongs to the first class it matches. "letters" covers lowercase and caseless letters.
CHARACTER_CLASSES = {
    "spaces": " ",
    "letters": r"(?:[a-z]++|[\p{Ll}\p{Lo}\p{Lm}\p{M}])",
    "breaks": r"\s",
    "symbols": r"[#*$%&|<>]",
    "capitals": r"[\p{Lu}\p{Lt}]",
    "punctuation": r"[\p{P}\p{Z}&&[^@/\\_{}\[\]]]",
    "digits": r"\p{N}",
    "others": r"(?s:.)",
}

# Fixed-point weight of one document in the profiles. Integer sums do not depend on aggregation order.
_DOCUMENT_WEIGHT = 2**24

# Short words (bucket 0) are counted individually. The far more numerous long words share a counter per hash bucket.
_WORD_BUCKET_SQL = "if(length(word) <= 5, 0, pmod(hash(word), 4096) + 1)"

# Chi-squared critical value for one degree of freedom at the 1% significance level.
_CHI_SQUARED_CRITICAL_VALUE = 6.63


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters.

    The base rules reject a text with fewer than `min_words` words, or with more than
    `max_repeat_percent` of its words in repeated n-grams of length `window_words`.

    The distance limits apply only to texts with at least `min_sample_chars` characters and
    `min_sample_words` words respectively. Each limit is widened by the sampling noise for that length.

    The distance between a language and a text with no common words depends on how frequent those words
    are in the language. The word limit is therefore the fraction `max_word_distance_share` of this baseline.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    window_words: int = 8
    max_char_distance: float = 0.16
    min_sample_chars: int = 200
    max_word_distance_share: float = 0.75
    min_sample_words: int = 30


def build_language_profiles(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    common_words: int = 24,
    min_documents: int = 20,
) -> DataFrame:
    """Build a profile from all of `docs` for each `lang` with at least `min_documents` non-empty texts.

    `class_shares` holds the median share of each character class. `word_shares` holds the mean share
    of each of the `common_words`, followed by that of all other words. Weights are independent of
    document length and duplicates and near duplicates are down-weighted, so neither long junk
    documents nor mass duplication can skew a profile.
    """
    if common_words > 255:
        raise ValueError("at most 255 common words can be compared")
    texts = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    texts = with_duplicate_weights(
        texts.filter("lang IS NOT NULL AND text != ''"), "lang"
    )
    texts = texts.withColumn("weight", F.ceil(F.col("weight") * _DOCUMENT_WEIGHT))
    class_shares = _compute_median_class_shares(texts).filter(
        F.col("documents") >= min_documents
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        class_shares = scratch.lookup(class_shares).rows
        eligible_texts = texts.join(class_shares, "lang", "left_semi")
        return materialize(
            _compute_mean_word_shares(eligible_texts, common_words, scratch).join(
                class_shares, "lang"
            )
        )


def evaluate_quality(
    docs: DataFrame,
    profiles: DataFrame,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Add the base counts, `base_failed`, `kept`, both distances and `reference_lang` to every row.

    The counts are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate
    an earlier line) and `n_repeat_words`, for which n-grams are compared by 64-bit hashes.
    A null text is treated as empty and fails the base rules.

    A row with a null language is compared with all profiles, and diverges only if it matches none. A row
    whose language has no profile gets null distances and is checked against the base rules only.
    Duplicate rows get identical results.
    """
    baseline_distance = jensen_shannon_distance(
        F.lit([0, 1]), _pool_common_words(F.col("word_shares"))
    )
    profile = F.struct(
        "lang",
        "class_shares",
        "common_words",
        "word_shares",
        baseline_distance.alias("bare_distance"),
    )
    profile_lookup = profiles.select(
        F.col("lang").alias("label"), F.array(profile).alias("references")
    )
    profile_lookup = profile_lookup.union(
        profiles.select(F.lit(None), F.collect_list(profile))
    )

    text = null_to_empty(F.col("row")[text_col])
    packed = pack_columns(docs, lang=F.col(lang_col)).join(
        broadcast_if_small(profile_lookup), F.expr("lang <=> label"), "left"
    )

    def compute_metrics(words: Column, class_counts: Column) -> Column:
        nearest = _compute_profile_distances(
            words, class_counts, F.col("references"), rules
        )
        return F.struct(
            _compute_base_counts(text, words, class_counts, rules).alias("base"),
            nearest.alias("nearest"),
        )

    metrics = bind_once(
        split_words(text),
        lambda words: bind_once(
            _count_character_classes(text), partial(compute_metrics, words)
        ),
    )
    metrics = packed.select("row", expand_struct(metrics)).select(
        "row", "base.*", "nearest.*"
    )
    base_failed = F.expr(
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    diverges = F.coalesce("diverges", F.lit(False))
    evaluated = metrics.withColumns(
        {"base_failed": base_failed, "kept": ~(base_failed | diverges)}
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return unpack_columns(
        evaluated,
        *count_cols,
        "base_failed",
        "kept",
        "char_distance",
        "word_distance",
        "reference_lang",
    )


def jensen_shannon_distance(counts: Column, reference_shares: Column) -> Column:
    """Return the Jensen-Shannon distance between the histogram `counts` and `reference_shares`.

    Ranges from 0 for identical distributions to 1 for disjoint ones. Null for an empty histogram.
    """

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def compute_distance(observed_shares: Column) -> Column:
        divergence = (
            total(
                F.zip_with(
                    observed_shares,
                    reference_shares,
                    lambda p, q: kl_term(p, q) + kl_term(q, p),
                ),
                "double",
            )
            / 2
        )
        return F.when(observed_shares[0].isNotNull(), F.sqrt(F.abs(divergence)))

    return bind_once(_normalise_counts(counts), compute_distance)


def _exceeds_distance_limit(
    distance: Column, limit: Column, degrees_of_freedom: Column, sample_size: Column
) -> Column:
    """Check whether `distance` exceeds `limit` after allowing for sampling noise.

    A sample of size n diverges from its source by about `degrees_of_freedom / (8 n ln 2)` bits by chance.
    """
    sampling_noise = F.try_divide(degrees_of_freedom, 8 * log(2) * sample_size)
    return F.coalesce(distance**2 > limit**2 + sampling_noise, F.lit(False))


def _diverges_from_profile(
    distances: Column,
    n_common: Column,
    n_words: Column,
    n_chars: Column,
    rules: QualityRules,
) -> Column:
    """Check whether a sufficiently long text exceeds the character or word distance limit.

    Characters within a word are not independent, so the word count is the sample size for both checks.

    In a short text, noise in the individual common word counts can mask that all of them are missing.
    Their sum is far more stable, so the `pooled` distance is checked against the same limit.
    """
    char_limit = F.lit(rules.max_char_distance)
    word_limit = rules.max_word_distance_share * distances["bare"]
    chars_diverge = _exceeds_distance_limit(
        distances["chars"], char_limit, F.lit(len(CHARACTER_CLASSES) - 1), n_words
    )
    words_diverge = _exceeds_distance_limit(
        distances["words"], word_limit, n_common, n_words
    )
    words_diverge |= _exceeds_distance_limit(
        distances["pooled"], word_limit, F.lit(_CHI_SQUARED_CRITICAL_VALUE), n_words
    )
    return ((n_chars >= rules.min_sample_chars) & chars_diverge) | (
        (n_words >= rules.min_sample_words) & words_diverge
    )


def _compute_base_counts(
    text: Column, words: Column, class_counts: Column, rules: QualityRules
) -> Column:
    count_by_class = {name: class_counts[i] for i, name in enumerate(CHARACTER_CLASSES)}
    counts = {
        "n_chars": total(class_counts),
        "n_words": F.size(words),
        "word_chars": total(class_counts)
        - count_by_class["spaces"]
        - count_by_class["breaks"],
        "n_symbols": count_by_class["symbols"],
        "n_dup_lines": bind_once(
            F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
            _count_duplicates,
        ),
        "n_repeat_words": _count_words_in_repeated_ngrams(words, rules.window_words),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_words_in_repeated_ngrams(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting by hash makes equal n-grams adjacent. Each repeated n-gram counts its words only up to the
    start of the next one, so overlaps are not counted twice.
    """

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_repeated(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, i - 1)["hash"], F.get(sorted_ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_repeated)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(ngram_size)
                ),
            )
        )

    def count_repeated_words(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes,
            lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
        )
        return F.when(
            _count_duplicates(hashes) > 0,
            bind_once(
                bind_once(F.sort_array(ngrams), find_repeat_starts), count_covered_words
            ),
        ).otherwise(0)

    return bind_once(_hash_ngrams(words, ngram_size), count_repeated_words)


def _hash_ngrams(words: Column, ngram_size: int) -> Column:
    """Return a 64-bit hash of the n-gram starting at each word. Unigrams are returned unhashed.

    Each pass doubles the n-gram size. Trailing n-grams are truncated to different lengths, so they
    never count as repeats.
    """
    if ngram_size == 1:
        return words

    def combine_halves(half_hashes: Column) -> Column:
        return F.zip_with(
            half_hashes,
            F.slice(half_hashes, ngram_size // 2 + 1, F.size(half_hashes)),
            lambda a, b: F.xxhash64(a, b),
        )

    return bind_once(_hash_ngrams(words, ngram_size - ngram_size // 2), combine_halves)


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _compute_profile_distances(
    words: Column, class_counts: Column, profiles: Column, rules: QualityRules
) -> Column:
    """Return the distances to the best-matching profile, and whether the text `diverges` from it.

    Any text is close to a language with hardly any common words. Profiles that accept the text therefore
    rank first, then those whose common words occur in it, and word distances are compared relative
    to the baseline for a text with no common words (`bare_distance`).
    """

    def compare_to_profile(profile: Column) -> Column:
        common_words = profile["common_words"]
        word_shares = profile["word_shares"]

        def compute_distances(word_counts: Column) -> Column:
            return F.struct(
                jensen_shannon_distance(word_counts, word_shares).alias("words"),
                jensen_shannon_distance(
                    _pool_common_words(word_counts), _pool_common_words(word_shares)
                ).alias("pooled"),
                jensen_shannon_distance(class_counts, profile["class_shares"]).alias(
                    "chars"
                ),
                profile["bare_distance"].alias("bare"),
                (F.element_at(word_counts, -1) == F.size(words)).alias("is_bare"),
            )

        def build_result(distances: Column) -> Column:
            return F.struct(
                _diverges_from_profile(
                    distances,
                    F.size(common_words),
                    F.size(words),
                    total(class_counts),
                    rules,
                ).alias("diverges"),
                distances["is_bare"].alias("is_bare"),
                F.when(
                    ~distances["is_bare"],
                    F.try_divide(distances["words"], distances["bare"]),
                ).alias("relative"),
                distances["chars"].alias("char_distance"),
                distances["words"].alias("word_distance"),
                profile["lang"].alias("reference_lang"),
            )

        return bind_once(
            bind_once(_count_common_words(words, common_words), compute_distances),
            build_result,
        )

    return F.array_min(F.transform(profiles, compare_to_profile))


def _pool_common_words(histogram: Column) -> Column:
    """Collapse a word histogram into two bins: common words and all other words."""
    return F.array(
        total(F.slice(histogram, 1, F.size(histogram) - 1), "double"),
        F.element_at(histogram, -1),
    )


def _count_common_words(words: Column, common_words: Column) -> Column:
    """Return the count of each of `common_words` in `words`, followed by the count of all other words.

    Each word is encoded as the character whose code point is its rank, because counting in a string is fast.
    """

    def build_histogram(ranks: Column) -> Column:
        def count_occurrences(rank: Column) -> Column:
            return (
                F.octet_length(ranks) - F.octet_length(F.replace(ranks, rank))
            ) / F.octet_length(rank)

        common_counts = F.transform(
            common_words, lambda _, i: count_occurrences(F.char(i + 1)).cast("int")
        )
        return F.array_append(common_counts, F.size(words) - F.length(ranks))

    def encode_ranks(common_csv: Column, max_word_bytes: Column) -> Column:
        candidates = F.filter(
            words, lambda word: F.octet_length(word) <= max_word_bytes
        )
        return F.array_join(
            F.transform(
                candidates, lambda word: F.char(F.find_in_set(word, common_csv))
            ),
            "",
        )

    max_word_bytes = F.array_max(
        F.transform(common_words, lambda word: F.octet_length(word))
    )
    ranks = bind_once(
        F.array_join(common_words, ","),
        lambda common_csv: bind_once(max_word_bytes, partial(encode_ranks, common_csv)),
    )
    return bind_once(F.replace(ranks, F.char(F.lit(0))), build_histogram)


def _count_character_classes(text: Column) -> Column:
    """Count the characters in each class. Classes are removed in turn, so later patterns scan little text."""

    def count_classes(remaining: Column, patterns: list[str]) -> Column:
        if len(patterns) == 1:
            return F.array(F.length(remaining))
        stripped = F.regexp_replace(remaining, f"{patterns[0]}++", "")
        return bind_once(
            stripped,
            lambda rest: F.array_prepend(
                count_classes(rest, patterns[1:]), F.length(remaining) - F.length(rest)
            ),
        )

    def count_with_spaces(rest: Column) -> Column:
        return F.array_prepend(
            count_classes(rest, other_patterns),
            F.octet_length(text) - F.octet_length(rest),
        )

    space, *other_patterns = CHARACTER_CLASSES.values()
    return bind_once(F.replace(text, F.lit(space)), count_with_spaces)


def _normalise_counts(counts: Column) -> Column:
    def divide_by_total(values: Column) -> Column:
        return bind_once(
            total(values, "double"),
            lambda total_count: F.transform(
                values, lambda value: F.try_divide(value, total_count)
            ),
        )

    return bind_once(counts, divide_by_total)


def _compute_median_class_shares(texts: DataFrame) -> DataFrame:
    """Compute the weighted median share of each character class per language.

    Shares are rounded up to thousandths, so an exact median needs at most 1,001 counters per task.
    """
    shares = texts.select(
        "lang",
        "weight",
        expand_struct(
            F.struct(
                _normalise_counts(_count_character_classes(F.col("text"))).alias(
                    "shares"
                )
            )
        ),
    )
    medians = (
        F.expr(f"percentile(ceil(shares[{i}] * 1000), 0.5, weight)")
        for i in range(len(CHARACTER_CLASSES))
    )
    medians = shares.groupBy("lang").agg(
        F.count("*").alias("documents"), F.array(*medians).alias("medians")
    )
    return medians.select(
        "lang", "documents", _normalise_counts(F.col("medians")).alias("class_shares")
    )


def _compute_mean_word_shares(
    texts: DataFrame, common_words: int, scratch: ScratchSpace
) -> DataFrame:
    """Compute each language's exact `common_words` and `word_shares` without shuffling its whole vocabulary.

    A bucket's weight is an upper bound on the weight of any word in it. Only buckets that reach the
    weight of the lowest-ranked common word among the short words can therefore contain another. The
    texts are rescanned to count individual words only if such buckets exist.
    """
    tokenized = texts.select(
        "lang",
        "weight",
        expand_struct(F.struct(split_words(F.col("text")).alias("words"))),
    )
    occurrences = tokenized.withColumn(
        "weight", F.expr("weight div greatest(size(words), 1)")
    )
    occurrences = occurrences.select(
        "lang", "weight", F.explode("words").alias("word")
    ).withColumn("bucket", F.expr(_WORD_BUCKET_SQL))
    weight_sum = F.sum("weight").alias("weight")
    counters = occurrences.groupBy(
        "lang", "bucket", F.expr("if(bucket = 0, word, '') AS word")
    ).agg(weight_sum)
    counters = scratch.materialize(counters)

    word_weights = counters.filter("bucket = 0").drop("bucket")
    cutoffs = (
        _get_top_words(word_weights, common_words)
        .filter(F.col("position") == common_words)
        .selectExpr("lang", "weight AS least")
    )
    candidate_buckets = (
        counters.filter("bucket > 0")
        .join(cutoffs, "lang", "left")
        .filter("weight >= coalesce(least, 1)")
    )
    candidate_buckets = scratch.lookup(candidate_buckets.select("lang", "bucket")).rows
    if not candidate_buckets.isEmpty():
        word_weights = word_weights.union(
            occurrences.join(candidate_buckets, ["lang", "bucket"])
            .groupBy("lang", "word")
            .agg(weight_sum)
        )

    top_words = _get_top_words(word_weights, common_words).select(
        "lang", F.struct("position", "word", "weight").alias("entry")
    )
    lang_stats = (
        counters.groupBy("lang").agg(weight_sum).join(top_words, "lang", "left")
    )
    lang_stats = lang_stats.groupBy("lang", "weight").agg(
        F.sort_array(F.collect_list("entry")).alias("common")
    )
    histogram = F.array_append(
        "common.weight", F.col("weight") - total(F.col("common.weight"))
    )
    return lang_stats.select(
        "lang",
        F.col("common.word").alias("common_words"),
        _normalise_counts(histogram).alias("word_shares"),
    )


def _get_top_words(word_weights: DataFrame, count: int) -> DataFrame:
    """Return the top `count` alphabetic words by weight for each language."""
    alphabetic_words = word_weights.filter(
        (F.col("weight") > 0) & F.col("word").rlike(r"^[\p{L}\p{M}]+$")
    )
    return get_top_n_per_key(
        alphabetic_words, ["lang"], [F.desc("weight"), "word"], count
    )
