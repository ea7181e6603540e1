"""Detect licences by sentence matching (German, Manabe and Inoue, 2010).

Each sentence containing a legal keyword is normalised and mapped to the identifier of a known
licence sentence. Ordered rules are then matched against the identifier sequence. This distinguishes
related licences by their clauses and avoids reporting a modified licence as the original.
The scan is a single pass of Spark SQL functions and needs no shuffle.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import license_rules as known
from tillhouse.llm.columns import expand_struct, bind_once
from tillhouse.llm.rows import pack_columns, unpack_columns

UNKNOWN = "UNKNOWN"

# Split after terminal punctuation, before a list of clauses, at a blank line (even inside a comment),
# and before a line that starts a notice. Other line breaks are treated as line wrapping.
_SENTENCE_END_PATTERN = "|".join(
    [
        r"""(?<=[.!?])(?<!(?i:\b(?:v|ver|inc|ltd|co))\.)["')]?\s++""",
        r"(?<=conditions:|met:|following:|restrictions:)\s++",
        r"\n[ \t\r*#/;-]*+\n",
        r"\n(?=[ \t*#/;-]*+(?:Copyright\b|SPDX-|Licen[sc]e:|Licen[sc]ed under|Released under|All [Rr]ights))",
    ]
)


def scan_licenses(
    docs: DataFrame,
    text_col: str = "text",
    rules: Sequence[known.LicenseRule] = known.RULES,
) -> DataFrame:
    """Scan the full text of each document and add licence columns.

    - `licenses`: the distinct licences found, sorted.
    - `license_kind`: the most restrictive of their `KINDS`. If no licence is found, "unknown" when
      there are unmatched sentences, otherwise "none".
    - `notices`: each match in order, with `license`, `kind`, `first_sentence` and `last_sentence`
      (zero-based), and the matched sentences as `evidence`.
    - `unmatched_sentences`: sentences with a legal keyword that match no rule, excluding copyright lines.

    Null and empty texts get empty lists and the kind "none". Duplicate rows get identical results.
    """
    text = F.col("row")[text_col]
    sentences = F.when(
        _has_legal_keyword(text), F.split(text, _SENTENCE_END_PATTERN)
    ).otherwise(F.array().cast("array<string>"))
    scanned = pack_columns(docs).select(
        "row",
        expand_struct(
            bind_once(
                sentences, lambda sentences: _match_license_rules(sentences, rules)
            )
        ),
    )

    kinds = F.filter(
        F.lit(list(known.KINDS)), lambda kind: F.array_contains("notices.kind", kind)
    )
    fallback_kind = F.when(F.size("unmatched_sentences") > 0, "unknown").otherwise(
        "none"
    )
    summary_cols = {
        "licenses": F.sort_array(F.array_distinct("notices.license")),
        "license_kind": F.coalesce(F.try_element_at(kinds, F.lit(-1)), fallback_kind),
    }
    return unpack_columns(
        scanned.withColumns(summary_cols),
        *summary_cols,
        "notices",
        "unmatched_sentences",
    )


def _match_license_rules(
    sentences: Column, rules: Sequence[known.LicenseRule]
) -> Column:
    """Encode legal sentences as a string of `<identifier:index>` tokens and match the rules against it."""

    def to_tokens(sentence: Column, index: Column) -> Column:
        identifiers = F.when(
            _has_legal_keyword(sentence),
            bind_once(_normalise_sentence(sentence), _classify_sentence),
        )
        return F.concat_ws(
            "",
            F.transform(
                identifiers, lambda name: F.format_string("<%s:%d>", name, index)
            ),
        )

    patterns = [_build_rule_pattern(rule) for rule in rules]
    token_sequence = F.concat_ws("", F.transform(sentences, to_tokens))
    matches = F.regexp_extract_all(
        token_sequence, F.lit("|".join([*patterns, "<(?!COPYRIGHT:)[^>]+>"])), 0
    )
    rule_labels = F.expr(
        f"array({', '.join(f'array({rule.license!r}, {rule.kind!r})' for rule in rules)})"
    )

    def build_notice(match: Column) -> Column:
        indices = F.array_distinct(
            F.regexp_extract_all(match, F.lit(r":(\d+)>"), 1)
        ).cast("array<int>")
        return bind_once(
            rule_labels[
                _first_match_value(
                    match, ((f"^{pattern}$", i) for i, pattern in enumerate(patterns))
                )
            ],
            lambda label: F.struct(
                label[0].alias("license"),
                label[1].alias("kind"),
                F.array_min(indices).alias("first_sentence"),
                F.array_max(indices).alias("last_sentence"),
                F.concat_ws(
                    " ", F.transform(indices, lambda index: sentences[index])
                ).alias("evidence"),
            ),
        )

    def split_notices(candidates: Column) -> Column:
        return F.struct(
            F.filter(candidates, lambda notice: notice["license"].isNotNull()).alias(
                "notices"
            ),
            F.filter(candidates, lambda notice: notice["license"].isNull())[
                "evidence"
            ].alias("unmatched_sentences"),
        )

    return bind_once(F.transform(matches, build_notice), split_notices)


def _has_legal_keyword(text: Column) -> Column:
    return bind_once(
        F.lower(text),
        lambda lower: F.exists(
            F.lit(list(known.LEGAL_KEYWORDS)), lambda keyword: lower.contains(keyword)
        ),
    )


def _normalise_sentence(sentence: Column) -> Column:
    sentence = F.lower(sentence)
    for pattern, replacement in known.NORMALISATION_RULES:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(sentence)


def _classify_sentence(sentence: Column) -> Column:
    """Return an array with the normalised sentence's identifier, or one per licence it grants by name."""
    name_pattern = "|".join(named.name for named in known.NAMED_LICENSES)
    grant_text = F.regexp_extract(sentence, f"(?:{known.GRANT_PATTERN})(.*)", 1)
    names = F.regexp_extract_all(
        grant_text, F.lit(rf"(?<= )(?:{name_pattern})(?= |$)"), 0
    )
    license_patterns = [
        (f"^(?:{named.name})$", named.license) for named in known.NAMED_LICENSES
    ]
    granted_licenses = F.array_distinct(
        F.transform(names, lambda name: _first_match_value(name, license_patterns))
    )
    statement_id = _first_match_value(
        sentence,
        ((pattern, name) for name, pattern in known.STATEMENT_PATTERNS.items()),
    )
    return bind_once(
        _first_match_value(
            sentence,
            ((pattern, name) for name, pattern in known.SENTENCE_PATTERNS.items()),
        ),
        lambda sentence_id: F.when(sentence_id.isNotNull(), F.array(sentence_id))
        .when(
            (F.size(names) > 0) & ~sentence.rlike(known.NEGATED_GRANT_PATTERN),
            granted_licenses,
        )
        .otherwise(F.array(F.coalesce(statement_id, F.lit(UNKNOWN)))),
    )


def _first_match_value(
    text: Column, pattern_values: Iterable[tuple[str, object]]
) -> Column:
    """Return the value paired with the first pattern that matches `text`, or null if none matches."""
    return F.coalesce(
        *(F.when(text.rlike(pattern), value) for pattern, value in pattern_values)
    )


def _build_rule_pattern(rule: known.LicenseRule) -> str:
    terms = (term.partition("?") for term in rule.sentences.split())
    return "".join(
        rf"(?:<{re.escape(identifier)}:\d+>){optional}"
        for identifier, optional, _ in terms
    )
