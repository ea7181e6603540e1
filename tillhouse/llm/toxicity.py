"""Score toxicity by comparing Kneser-Ney language models trained on toxic and non-toxic text.

Toxic and non-toxic texts differ in only a few percent of their words. With a full vocabulary, sampling
noise from the other words would dominate that signal. The vocabulary is therefore limited to terms, and
stems of rarer terms, that are strongly overrepresented in toxic texts. All other terms map to a single
out-of-vocabulary (OOV) token: their spelling would be equally likely in both classes, so it cancels out
of the likelihood ratio.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import inf, log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import iter_batch_slices
from tillhouse.llm.columns import expand_struct, null_to_empty, extract_terms
from tillhouse.llm.floods import with_duplicate_weights
from tillhouse.llm.kneser_ney import (
    MAX_SYMBOLS,
    LanguageModel,
    join_log_probabilities,
    load_models,
    build_ngram_table,
    trigrams,
)
from tillhouse.llm.rows import pack_columns, unpack_columns
from tillhouse.storage.scratch import ScratchSpace, broadcast_if_small, materialize

_STEM_MARKER = "-"
_BATCH_TERMS = 2**18


@dataclass(frozen=True)
class ToxicityConfig:
    """Training and scoring parameters for the toxicity model.

    A term or its stem (the first `stem_chars` characters) enters the vocabulary if it is at least `min_lift`
    times as common in toxic texts as in non-toxic ones, with a G-test statistic of at least `min_significance`.

    Models with up to `ngrams_in_memory` n-grams are sent to the executors; larger ones are applied with a
    join, which gives the same scores. The score is the probability that a text of `evidence_terms` terms
    with the same per-term log-likelihood ratio is toxic.
    Heavily duplicated training examples are downsampled to `max_spike`, as measured by `with_duplicate_weights`.
    """

    stem_chars: int = 5
    min_lift: float = 4.0
    min_significance: float = 20.0
    ngrams_in_memory: int = 900_000
    discount: float = 0.75
    evidence_terms: int = 100
    max_spike: float = 3


@dataclass(frozen=True)
class Vocabulary:
    """Maps the terms and stems in `marked` to token ids starting at 1. The last id is the OOV token."""

    marked: pa.Array
    stem_chars: int

    @property
    def size(self) -> int:
        return len(self.marked) + 1

    def trigrams(self, texts: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the trigrams and lengths of tokenized texts, in batches of bounded size."""
        lengths = pc.list_value_length(texts).to_numpy()
        for batch_slice in iter_batch_slices(lengths, _BATCH_TERMS):
            encoded = texts[batch_slice].flatten().dictionary_encode()
            terms = encoded.dictionary.cast(pa.string())
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(terms, 0, self.stem_chars), _STEM_MARKER, ""
            )
            indices = pc.coalesce(
                pc.index_in(terms, self.marked),
                pc.index_in(stems, self.marked),
                len(self.marked),
            )
            yield trigrams(
                indices.take(encoded.indices).to_numpy() + 1, lengths[batch_slice]
            ), lengths[batch_slice]


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: the materialized `ngrams` of both language models and the prior log odds of toxicity.

    `loaded` holds the non-toxic and toxic models in memory if they are small enough.
    """

    vocabulary: Vocabulary
    ngrams: DataFrame
    loaded: list[LanguageModel] | None
    prior_log_odds: float
    evidence_terms: int


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityConfig = ToxicityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a model on the full text of the `docs` that `labels` marks as toxic (1) or non-toxic (0).

    Labels with a null id or value are ignored, and an id with conflicting labels is treated as toxic.
    If there are no toxic examples, the model scores every text as 0.
    """
    labels = labels.select(
        F.col(id_col).alias("id"),
        (F.col(label_col).cast("int") > 0).cast("int").alias("label"),
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        labels = scratch.lookup(
            labels.dropna().groupBy("id").agg(F.max("label").alias("label"))
        ).rows
        labelled = docs.select(
            F.col(id_col).alias("id"), F.col(text_col).alias("text")
        ).join(labels, "id")
        labelled = with_duplicate_weights(labelled, "label", config.max_spike)
        labelled = labelled.where(
            "shiftrightunsigned(xxhash64(id), 32) < weight * pow(2, 32)"
        )
        class_counts = dict(labelled.groupBy("label").count().collect())
        texts = labelled.select(
            "label",
            expand_struct(F.struct(extract_terms(F.col("text")).alias("terms"))),
        )
        vocabulary = Vocabulary(
            _select_toxic_terms(
                scratch.materialize(_estimate_continuation_counts(texts, config)),
                config,
            ),
            config.stem_chars,
        )
        trigram_counts = scratch.materialize(_count_trigrams(texts, vocabulary))
        ngrams = materialize(build_ngram_table(trigram_counts, config.discount))
    loaded_models = (
        load_models(ngrams, 2, vocabulary.size)
        if ngrams.count() <= config.ngrams_in_memory
        else None
    )
    prior_log_odds = (
        log(class_counts[1] / (class_counts.get(0, 0) + 1))
        if 1 in class_counts
        else -inf
    )
    return ToxicityModel(
        vocabulary, ngrams, loaded_models, prior_log_odds, config.evidence_terms
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a `score` from 0 to 1, based only on the full text. Null or empty texts get the prior probability."""
    with_log_ratios = (
        _with_log_ratios_by_join if model.loaded is None else _with_log_ratios_in_memory
    )
    scored = with_log_ratios(pack_columns(docs, text=F.col(text_col)), model)
    score = 1 / (
        1 + F.exp(-(model.evidence_terms * F.col("log_ratio") + model.prior_log_odds))
    )
    return unpack_columns(scored.withColumn("score", score), "score")


def _with_log_ratios_in_memory(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `log_ratio`: the toxic minus the non-toxic log-likelihood of each `text`, divided by its term count."""
    vocabulary, (non_toxic_lm, toxic_lm) = model.vocabulary, model.loaded

    @F.arrow_udf("double")
    def log_ratio(term_lists: pa.Array) -> pa.Array:
        ratios = []
        for grams, lengths in vocabulary.trigrams(term_lists):
            codes, unique_grams = pd.factorize(grams)
            gram_ratios = toxic_lm.log_probabilities(
                unique_grams
            ) - non_toxic_lm.log_probabilities(unique_grams)
            text_indices = np.repeat(np.arange(len(lengths)), lengths)
            ratios.append(
                np.bincount(text_indices, gram_ratios[codes], len(lengths))
                / np.maximum(lengths, 1)
            )
        return pa.array(np.concatenate(ratios))

    return texts.withColumn("log_ratio", log_ratio(extract_terms(F.col("text"))))


def _with_log_ratios_by_join(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the same `log_ratio` as the in-memory path by joining each distinct text's trigrams to the n-gram table."""
    vocabulary = model.vocabulary

    def compute_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for grams, lengths in vocabulary.trigrams(batch["terms"]):
                text_indices = np.repeat(np.arange(len(lengths)), lengths)
                (text_indices, grams), counts = np.unique(
                    [text_indices, grams], axis=1, return_counts=True
                )
                digests = batch["digest"].take(row_offset + text_indices)
                yield pa.record_batch(
                    {
                        "digest": digests,
                        "gram": grams,
                        "share": counts / lengths[text_indices],
                    }
                )
                row_offset += len(lengths)

    texts = texts.withColumn("digest", F.sha2(null_to_empty(F.col("text")), 256))
    tokenized = texts.select("digest", extract_terms(F.col("text")).alias("terms"))
    with ScratchSpace(texts.sparkSession) as scratch:
        freqs = scratch.materialize(
            tokenized.mapInArrow(
                compute_frequencies, "digest string, gram long, share double"
            ).distinct()
        )
        log_probs = join_log_probabilities(
            freqs.select("gram").distinct(), model.ngrams, 2, vocabulary.size
        )
        gram_ratios = log_probs.groupBy("gram").agg(
            F.expr("sum(if(label = 1, 1, -1) * log_probability) AS evidence")
        )
        joined = freqs.join(scratch.lookup(gram_ratios).rows, "gram")
        ratios = broadcast_if_small(
            joined.groupBy("digest").agg(F.expr("sum(share * evidence) AS log_ratio"))
        )
    return texts.join(ratios, "digest", "left").fillna(0, ["log_ratio"])


def _estimate_continuation_counts(
    texts: DataFrame, config: ToxicityConfig
) -> DataFrame:
    """Estimate how many distinct terms precede each term and stem, per class (`ordinary` and `toxic`).

    Unlike raw frequencies, continuation counts are not inflated by duplicated or repetitive texts.
    They are approximated with sketches, so a task shuffles one row per term rather than one per bigram.
    """
    tokens = texts.select(
        "label", "terms", F.posexplode("terms").alias("place", "term")
    )
    stem = F.concat(F.left("term", F.lit(config.stem_chars)), F.lit(_STEM_MARKER))
    forms = F.when(
        F.length("term") >= config.stem_chars, F.array("term", stem)
    ).otherwise(F.array("term"))
    tokens = tokens.select(
        "label",
        F.expr("xxhash64(get(terms, place - 1)) AS before"),
        F.explode(forms).alias("form"),
    )
    return tokens.groupBy("form").agg(
        *(
            F.approx_count_distinct(
                F.when(F.col("label") == label, F.xxhash64("before", "form")), 0.15
            ).alias(name)
            for label, name in enumerate(["ordinary", "toxic"])
        )
    )


def _select_toxic_terms(counts: DataFrame, config: ToxicityConfig) -> pa.Array:
    non_toxic_total, toxic_total = (
        total or 1 for total in counts.agg(F.sum("ordinary"), F.sum("toxic")).first()
    )

    def g_test_term(count_col: str, class_total: int) -> Column:
        expected = (F.col("ordinary") + F.col("toxic")) * (
            class_total / (non_toxic_total + toxic_total)
        )
        return F.when(
            F.col(count_col) > 0,
            2 * F.col(count_col) * F.log(F.col(count_col) / expected),
        ).otherwise(0)

    candidates = counts.where(
        F.col("toxic") / toxic_total
        >= config.min_lift * F.col("ordinary") / non_toxic_total
    )
    scored = candidates.withColumn(
        "significance",
        g_test_term("ordinary", non_toxic_total) + g_test_term("toxic", toxic_total),
    )
    significant = scored.where(F.col("significance") >= config.min_significance)
    if significant.count() >= MAX_SYMBOLS:
        raise ValueError(
            f"a trigram has room for at most {MAX_SYMBOLS - 1} marked terms and stems"
        )
    forms = significant.select("form", "significance").toArrow()
    forms = forms.sort_by([("significance", "descending"), ("form", "ascending")])
    return forms["form"].combine_chunks().cast(pa.string())


def _count_trigrams(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                for grams, _ in vocabulary.trigrams(
                    batch["terms"].filter(pc.equal(batch["label"], label))
                ):
                    unique_grams, counts = np.unique(grams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "label": np.full(len(unique_grams), label),
                            "gram": unique_grams,
                            "count": counts,
                        }
                    )

    partial_counts = texts.mapInArrow(
        count_per_batch, "label long, gram long, count long"
    )
    return partial_counts.groupBy("label", "gram").agg(F.sum("count").alias("count"))
