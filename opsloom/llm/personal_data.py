"""PII detection using rules and pattern bootstrapping, implemented entirely with DataFrame functions.

Rule matches are the seeds. The words around each candidate identifier form its context patterns, such as
`call me at <number>`, and patterns and distinct identifiers form a bipartite graph. A pattern that mostly
matches known identifiers of one kind is trusted, and its label propagates to the unknown identifiers it
matches. These then support further patterns in the next pass (based on Agichtein and Gravano, 2000).
"""

import warnings
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    expr,
    forall,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from opsloom.llm.arrays import let
from opsloom.llm.corpus import DOC_KEY, nest_with_doc_key, select_text_columns
from opsloom.llm.spans import (
    as_spans,
    merge_sorted_spans,
    find_matches,
    redact_spans,
    span,
    add_uncovered_spans,
)
from opsloom.operators.joins import join_sparse, join_null_safe, with_group_aggregates
from opsloom.session import stage_to_parquet


class PiiRule(NamedTuple):
    """A regex and a validator for its matches. A match that fails validation is dropped, not retried."""

    pattern: str
    holds: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = transform(split(reverse(digits), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return when(length(digits).between(12, 19), passes_luhn).otherwise(False)


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


# Spans with the same start are listed in rule order. The lookbehinds and possessive quantifiers do not affect
# the matches; they keep matching time linear and the stack shallow on very long runs of letters or digits.
PII_RULES = {
    "email": PiiRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
    ),
    "ip": PiiRule(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address),
    "card": PiiRule(
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: _is_card_number(_extract_digits(value)),
    ),
    "phone": PiiRule(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}

# Regexes for candidate identifiers, keyed by the slot they fill in a context pattern.
SLOT_PATTERNS = {
    "address": r"[\w.%+-]++(?:@| ?[\[(]at[\])] ?)[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)*+",
    "number": r"[+(]?[0-9]++(?:(?:[./-]|\)? ?\(?)[0-9]++(?![A-Za-z]))*+(?![A-Za-z]|[_-]\w)",
    "code": r"(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9]++(?:[_-][A-Za-z0-9]++)*+",
}
MIN_IDENTIFIER_LENGTH = 6

_CANDIDATE_PATTERN = rf"(?<![\w.%+@-])(?:{'|'.join(SLOT_PATTERNS.values())})"
_CONTEXT_CHARS = 48

# Every rule and slot requires one of these characters, so most texts are scanned only once.
_PREFILTER_PATTERN = r"[0-9@\[(]"


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrapping settings. A trusted pattern needs at least `min_support` distinct known identifiers and `min_confidence`.

    A pattern's confidence for a kind is the total confidence of its known identifiers of that kind, divided by
    its total identifier count plus one. Seeds have confidence 1; other identifiers inherit that of their best pattern.
    Passes repeat until no identifier is added. A warning is emitted if `max_passes` stops them before convergence.
    """

    min_support: int = 5
    min_confidence: float = 0.7
    max_passes: int | None = None


class PersonalDataResult(NamedTuple):
    """The PII spans of each document, and the trusted patterns (`pattern`, `kind`, `confidence`, `support`)."""

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    *,
    seeds: DataFrame | None = None,
    bootstrapping: BootstrapConfig = BootstrapConfig(),
) -> PersonalDataResult:
    """Detect PII in the full text of each document. `seeds` (`kind`, `value`) adds known identifiers of any kind.

    `documents` has `doc_key`, `doc_id`, `base_spans` (rule matches) and `spans`, which also includes bootstrapped
    matches. Each input row yields one output row, even if it is a duplicate or has a null id; duplicates do not
    increase a pattern's support. Null and empty texts have no spans, and empty input yields empty results.
    If two kinds tie on confidence for an identifier, the one that sorts last is used.
    """
    text = col("text")
    detections = struct(
        find_rule_spans(text).alias("base_spans"),
        _extract_mentions(text).alias("mentions"),
    )
    scanned = stage_to_parquet(
        select_text_columns(docs).select(
            DOC_KEY, when(text.rlike(_PREFILTER_PATTERN), detections).alias("found")
        )
    )
    mentions = scanned.select(DOC_KEY, inline("found.mentions"))

    known_identifiers = mentions.select("identifier", col("rule").alias("kind"))
    if seeds is not None:
        known_identifiers = known_identifiers.union(
            seeds.select(lower("value"), "kind")
        )
    edges = mentions.select(
        "identifier", explode("patterns").alias("pattern")
    ).distinct()
    known_identifiers, patterns = _bootstrap(
        edges,
        known_identifiers.dropna().withColumn("confidence", lit(1.0)),
        bootstrapping,
    )

    discovered_spans = (
        join_null_safe(
            mentions.where("rule IS NULL").drop("patterns"),
            known_identifiers,
            ["identifier"],
            "inner",
        )
        .groupBy(DOC_KEY)
        .agg(
            collect_set(span(col("kind"), col("start"), col("end"))).alias("discovered")
        )
    )
    documents = (
        scanned.select(
            DOC_KEY,
            f"{DOC_KEY}.doc_id",
            coalesce("found.base_spans", array()).alias("base_spans"),
        )
        .join(discovered_spans, DOC_KEY, "left")
        .withColumn(
            "spans",
            add_uncovered_spans(col("base_spans"), coalesce("discovered", array())),
        )
    )
    return PersonalDataResult(documents.drop("discovered"), patterns)


def redact_personal_data(
    docs: DataFrame, detections: PersonalDataResult, *, placeholder: str = "<PERSONAL>"
) -> DataFrame:
    """Replace detected spans with `placeholder`, preserving all rows and columns of `docs`. Null texts stay null."""
    doc_spans = (
        detections.documents.where(size("spans") > 0)
        .select(DOC_KEY, "spans")
        .distinct()
    )
    rows = join_sparse(nest_with_doc_key(docs), doc_spans, DOC_KEY, "left")
    redacted_text = redact_spans(col("row.text"), col("spans"), placeholder)
    return rows.select(
        *(
            (redacted_text if name == "text" else col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def find_rule_spans(text: Column) -> Column:
    """Return the spans matched by `PII_RULES`, sorted by position."""

    def find_spans_for_kind(kind: str) -> Column:
        pattern, is_valid = PII_RULES[kind]
        return as_spans(
            F.filter(find_matches(text, pattern), lambda match: is_valid(match.value)),
            kind,
        )

    return merge_sorted_spans(*map(find_spans_for_kind, PII_RULES))


def _extract_mentions(text: Column) -> Column:
    """Extract each candidate identifier with its offsets, its matching `rule` (if any) and its context `patterns`."""

    def build_mention(match: Column) -> Column:
        def match_rule(kind: str) -> Column:
            pattern, is_valid = PII_RULES[kind]
            return when(
                exists(regexp_extract_all(match.value, lit(pattern), 0), is_valid), kind
            )

        return struct(
            match.start.alias("start"),
            match.end.alias("end"),
            lower(match.value).alias("identifier"),
            coalesce(*map(match_rule, PII_RULES)).alias("rule"),
            _context_patterns(match).alias("patterns"),
        )

    candidates = find_matches(text, _CANDIDATE_PATTERN, _CONTEXT_CHARS)
    return transform(
        F.filter(
            candidates, lambda match: match.end - match.start >= MIN_IDENTIFIER_LENGTH
        ),
        build_mention,
    )


def _context_patterns(match: Column) -> Column:
    """Build patterns from the slot and words on the same line: one to three before, one on each side, or two after."""
    slot = coalesce(
        *(
            when(match.value.rlike(f"^(?:{regex})$"), f"<{name}>")
            for name, regex in SLOT_PATTERNS.items()
        )
    )

    def extract_words(context: Column, line_index: int) -> Column:
        return regexp_extract_all(
            lower(substring_index(context, "\n", line_index)), lit(r"\p{L}+"), 0
        )

    def build_patterns(parts: Column) -> Column:
        left_reversed = parts[0]
        slot_token = parts[1]
        right_words = parts[2]

        def build_pattern(num_left: int, num_right: int) -> Column:
            tokens = concat(
                reverse(F.slice(left_reversed, 1, num_left)),
                slot_token,
                F.slice(right_words, 1, num_right),
            )
            return when(
                (size(left_reversed) >= num_left) & (size(right_words) >= num_right),
                array_join(tokens, " "),
            )

        return array_compact(
            array(
                build_pattern(1, 0),
                build_pattern(2, 0),
                build_pattern(3, 0),
                build_pattern(1, 1),
                build_pattern(0, 2),
            )
        )

    return let(
        array(
            reverse(extract_words(match.before, -1)),
            array(slot),
            extract_words(match.after, 1),
        ),
        build_patterns,
    )


def _bootstrap(
    edges: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Alternately score patterns and identifiers until no identifier is added. Return both with kind and confidence.

    The returned patterns are those applied in the last pass, so every identifier they match is also returned.
    """
    edges = with_group_aggregates(edges, ["pattern"], F.count("*").alias("degree"))
    edges = stage_to_parquet(edges.where(col("degree") >= config.min_support))
    known_identifiers = stage_to_parquet(_select_best_kind(seeds))
    num_known = known_identifiers.count()
    patterns = _select_trusted_patterns(edges, known_identifiers, config).limit(0)
    for _ in count() if config.max_passes is None else range(config.max_passes):
        patterns = _select_trusted_patterns(edges, known_identifiers, config)
        inferred_labels = join_null_safe(edges, patterns, ["pattern"], "inner")
        known_identifiers = stage_to_parquet(
            _select_best_kind(
                known_identifiers.unionByName(
                    inferred_labels.select(known_identifiers.columns)
                )
            )
        )
        num_known, previous_num_known = known_identifiers.count(), num_known
        if num_known == previous_num_known:
            break
    else:
        warnings.warn(
            f"bootstrapping was ended by max_passes={config.max_passes}; identifiers may be missing"
        )
    return known_identifiers, patterns


def _select_trusted_patterns(
    edges: DataFrame, known_identifiers: DataFrame, config: BootstrapConfig
) -> DataFrame:
    return (
        join_null_safe(edges, known_identifiers, ["identifier"], "inner")
        .groupBy("pattern", "kind")
        # Round so that floating-point summation order cannot affect ties or threshold checks.
        .agg(
            expr("round(sum(confidence) / (max(degree) + 1), 9) AS confidence"),
            F.count("*").alias("support"),
        )
        .where(
            (col("support") >= config.min_support)
            & (col("confidence") >= config.min_confidence)
        )
    )


def _select_best_kind(scored_labels: DataFrame) -> DataFrame:
    best_labels = scored_labels.groupBy("identifier").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return best_labels.select("identifier", "best.kind", "best.confidence")
