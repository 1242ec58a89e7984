"""Redact personal identifiers (PII), and terms that could re-identify them, in pure Spark SQL.

Masking an address is of little use if a rare surname next to it remains. Following Sanchez and Batet
(JASIST 2016), each identifier is a protected entity ``c`` with information content ``-log p(c)``.
A term ``t`` discloses ``log(p(c | t) / p(c))`` of it, their pointwise mutual information. A term
that discloses too large a fraction is generalised to a prefix, or redacted if the prefix does too.

Probabilities are document frequencies over the corpus, and a term co-occurs with an entity if it
appears anywhere in a text that mentions it. Any rare word in a single text would pass that test by
chance, so a term must also appear near a mention, or in several distinct texts with the entity.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from wagemill.llm.passes import passes_over
from wagemill.llm.span_expressions import distinct, let, regex_match_spans, replaced
from wagemill.relational.keyed import (
    semi_join,
    broadcast_if_small,
    lookup,
    summarize,
    union_all,
)
from wagemill.sources.scratch import materialize


class PiiType(NamedTuple):
    """A type of PII, matched by the Java regex ``pattern`` in texts that pass the ``clue`` prefilter.

    ``valid`` and ``identity`` are SQL templates over the match ``{0}``: a validation predicate, and
    an expression that normalises different spellings to one canonical value.
    """

    name: str
    pattern: str
    clue: str = ""
    valid: str = "true"
    identity: str = "lower({0})"


_DIGITS_TEMPLATE = "regexp_replace({0}, '[^0-9]', '')"
_LUHN_CHECK_TEMPLATE = f"""aggregate(
    transform(split(reverse({_DIGITS_TEMPLATE}), ''), (_digit, _place) -> int(_digit) * (1 + _place % 2)),
    0, (_sum, _weighted) -> _sum + _weighted - if(_weighted > 9, 9, 0)) % 10 = 0"""

# The patterns avoid backtracking and never restart inside a run that already failed to match. They
# are equivalent to the naive patterns, but run in linear time and without recursion.
PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    PiiType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        clue="[0-9][.]",
        valid="forall(split({0}, '[.]'), _part -> double(_part) <= 255)",
    ),
    PiiType(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        clue="[0-9]",
        valid=f"length({_DIGITS_TEMPLATE}) BETWEEN 12 AND 19 AND {_LUHN_CHECK_TEMPLATE}",
        identity=_DIGITS_TEMPLATE,
    ),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        clue="[+]",
        valid=f"length({_DIGITS_TEMPLATE}) BETWEEN 9 AND 15",
        identity=_DIGITS_TEMPLATE,
    ),
)

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REDACTED]"
GENERALISED_PREFIX_LENGTH = 3

_EMPTY_SPANS = "cast(array() AS array<struct<start int, end int, kind string, replacement string>>)"
_TEXT_DIGEST = "unhex(sha2(text, 256)) AS digest"


def sanitise(
    docs: DataFrame,
    pii_types: Sequence[PiiType] = PII_TYPES,
    disclosure_limit: float = 0.9,
    reach: int = 8,
    min_support: int = 1,
    min_texts: int = 2,
) -> DataFrame:
    """Return the sanitised ``text``, redacted ``spans`` and ``original`` struct for each row.

    A span has ``start``, ``end``, ``kind`` and ``replacement``. Offsets are end-exclusive code point
    positions in the original text. Spans are sorted by start, then in the order of ``pii_types``.
    Identifier spans may overlap each other, but never overlap spans of kind ``term``.

    A term re-identifies an entity if it discloses at least ``disclosure_limit`` of the entity's
    information content, based on document-level counts. The pair must co-occur at any distance in
    at least ``min_texts`` distinct texts, or within ``reach`` terms in at least ``min_support``
    documents. Every occurrence of the term is then replaced in all texts that mention the entity.

    Texts without an identifier, including nulls, are unchanged. Every row counts as a document,
    including duplicates, and only its ``text`` is read. Empty input gives an empty result.
    """
    if min_texts < 2:
        raise ValueError("min_texts must be at least 2")
    rows = docs.select("text", struct("*").alias("original"))
    with passes_over(docs) as persist_result:
        pii_texts = materialize(
            _find_texts_with_mentions(docs.select("text"), pii_types)
        )
        text_entities = pii_texts.selectExpr(
            "digest",
            "copies",
            "length",
            "explode(array_distinct(mentions.entity)) AS entity",
        )
        entities = materialize(_aggregate_entities(text_entities))
        cohorts = materialize(_build_cohorts(text_entities, entities))
        nearby_counts = _count_nearby_cooccurrences(pii_texts, reach)
        cohort_counts = materialize(_count_cohort_cooccurrences(pii_texts, cohorts))
        pairs = _filter_pairs_by_support(
            nearby_counts, cohort_counts, entities, min_support, min_texts
        )
        disclosing_forms = materialize(
            _find_disclosing_forms(docs.select("text"), pairs, disclosure_limit)
        )
        protected_entities = text_entities.select("digest", "entity").union(
            cohorts.select("digest", "cohort")
        )
        redacted = persist_result(
            _apply_redactions(
                pii_texts,
                _find_term_spans(pii_texts, protected_entities, disclosing_forms),
            )
        )

    has_pii = f"coalesce(size({_mentions_expr(pii_types)}) > 0, false)"
    changed = lookup(
        rows.filter(has_pii).selectExpr(_TEXT_DIGEST, "original"), redacted, ["digest"]
    )
    unchanged = rows.filter(f"NOT {has_pii}").selectExpr(
        "*", f"{_EMPTY_SPANS} AS spans"
    )
    return changed.select("text", "spans", "original").unionByName(unchanged)


def sanitise_documents(docs: DataFrame, **options) -> DataFrame:
    """Return ``docs`` with ``text`` sanitised, updating ``n_chars`` if that column exists."""
    row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = expr("if(size(spans) > 0, length(text), original.n_chars)")
        row = row.withField("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return sanitise(docs, **options).select(row.alias("row")).select("row.*")


def _mentions_expr(pii_types: Sequence[PiiType]) -> str:
    """Build SQL for the sorted valid PII matches in ``text``, each with an ``entity`` hash."""
    array_exprs = []
    for rank, pii_type in enumerate(pii_types):
        valid_matches = f"filter({regex_match_spans('text', pii_type.pattern)}, _m -> {pii_type.valid.format('_m.value')})"
        mention = f"""named_struct(
            'start', _m.start, 'rank', {rank}, 'end', _m.end, 'kind', '{pii_type.name}',
            'entity', xxhash64('{pii_type.name}', {pii_type.identity.format("_m.value")}))"""
        array_exprs.append(
            f"if(text RLIKE r'{pii_type.clue}', transform({valid_matches}, _m -> {mention}), array())"
        )
    return f"sort_array(concat({', '.join(array_exprs)}))"


def _generalise_term(term: str) -> str:
    return f"left({term}, {GENERALISED_PREFIX_LENGTH}) || '*'"


def _term_form_hashes(terms: str) -> str:
    """Build SQL for the distinct, case-insensitive hashes of terms and their generalisations."""
    exact_hashes = "transform(_terms, _term -> xxhash64(_term))"
    generalised_hashes = (
        f"transform(_terms, _term -> xxhash64({_generalise_term('_term')}))"
    )
    lowercase_terms = f"transform(array_distinct({terms}), _term -> lower(_term))"
    return let(
        f"array_union({exact_hashes}, {generalised_hashes})", _terms=lowercase_terms
    )


def _find_texts_with_mentions(
    texts: DataFrame, pii_types: Sequence[PiiType]
) -> DataFrame:
    """Return distinct texts containing PII, with ``mentions``, ``copies`` and non-PII ``terms``."""
    with_mentions = texts.selectExpr(
        "text", f"{_mentions_expr(pii_types)} AS mentions"
    ).filter("size(mentions) > 0")
    deduplicated = summarize(
        with_mentions,
        [_TEXT_DIGEST],
        "first(text) AS text",
        "first(mentions) AS mentions",
        "count(*) AS copies",
    )
    blanked = replaced("text", "mentions", lambda span, length: f"space({length})")
    terms = let(regex_match_spans("_blanked", TERM_PATTERN), _blanked=blanked)
    return deduplicated.selectExpr("*", f"{terms} AS terms", "length(text) AS length")


def _aggregate_entities(text_entities: DataFrame) -> DataFrame:
    """Count the documents and distinct ``texts`` per ``entity``, and find its ``longest`` text.

    Entities mentioned in exactly the same texts have identical counts and share a ``cohort``.
    """
    return summarize(
        text_entities,
        ["entity"],
        "sum(copies) AS with_entity",
        "count(*) AS texts",
        "max(struct(length, digest)).digest AS longest",
        "bit_xor(xxhash64(digest)) AS cohort",
    )


def _build_cohorts(text_entities: DataFrame, entities: DataFrame) -> DataFrame:
    """Return one row per ``cohort`` and text ``digest``, for cohorts with multiple texts."""
    recurring = lookup(text_entities, entities.filter("texts > 1"), ["entity"], "inner")
    return recurring.select("cohort", "with_entity", "longest", "digest").distinct()


def _count_cohort_cooccurrences(pii_texts: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Count documents (``together``) per ``cohort`` and ``form`` co-occurring in multiple ``texts``.

    Such a form must appear in a text other than the cohort's longest. The longest text, which may
    be a directory of thousands of entities, is therefore only probed for those forms instead of
    being cross joined with every entity.
    """
    forms = semi_join(pii_texts, cohorts, ["digest"]).selectExpr(
        "digest", "copies", f"{_term_form_hashes('terms.value')} AS forms"
    )
    forms = materialize(forms)
    shorter_texts = lookup(
        cohorts.filter("digest <> longest"), forms, ["digest"], "inner"
    )
    partial_counts = summarize(
        shorter_texts.selectExpr("*", "explode(forms) AS form"),
        ["cohort", "with_entity", "longest", "form"],
        "sum(copies) AS together",
        "count(*) AS texts",
    )
    longest_text_forms = forms.selectExpr(
        "digest AS longest", "copies", "explode(forms) AS form"
    )
    total_counts = lookup(
        partial_counts, longest_text_forms, ["longest", "form"]
    ).selectExpr(
        "cohort",
        "with_entity",
        "form",
        "together + coalesce(copies, 0) AS together",
        "texts + int(copies IS NOT NULL) AS texts",
    )
    return total_counts.filter("texts > 1")


def _count_nearby_cooccurrences(pii_texts: DataFrame, reach: int) -> DataFrame:
    """Count the documents in which each ``entity`` and ``form`` occur within ``reach`` terms."""
    # After merging by position, a mention's index counts both the preceding terms and mentions.
    merged = """sort_array(concat(
        transform(terms.start, _start -> 2L * _start),
        transform(mentions, _m -> 2L * _m.start + 1)))"""
    mention_indices = f"array_compact(transform({merged}, (_code, _n) -> if(_code % 2 = 1, _n, NULL)))"
    window_indices = f"sequence(_place - _n - {reach}, _place - _n + {reach - 1})"
    nearby_terms = (
        f"array_compact(transform({window_indices}, _i -> get(terms, _i).value))"
    )
    pairs = f"""transform({mention_indices}, (_place, _n) -> transform(
        {_term_form_hashes(nearby_terms)}, _form -> named_struct('entity', mentions[_n].entity, 'form', _form)))"""
    return summarize(
        pii_texts.selectExpr("copies", f"inline({distinct(f'flatten({pairs})')})"),
        ["entity", "form"],
        "sum(copies) AS near",
    )


def _filter_pairs_by_support(
    nearby_counts: DataFrame,
    cohort_counts: DataFrame,
    entities: DataFrame,
    min_support: int,
    min_texts: int,
) -> DataFrame:
    """Return pairs with enough support, with their counts. A cohort is treated as one ``entity``."""
    nearby_pairs = lookup(
        nearby_counts.filter(f"near >= {min_support}"), entities, ["entity"]
    )
    nearby_pairs = lookup(
        nearby_pairs,
        cohort_counts.select("cohort", "form", "together"),
        ["cohort", "form"],
    )
    recurring_pairs = cohort_counts.filter(f"texts >= {min_texts}")
    return union_all(
        [
            nearby_pairs.selectExpr(
                "entity", "form", "with_entity", "coalesce(together, near) together"
            ),
            recurring_pairs.selectExpr(
                "cohort AS entity", "form", "with_entity", "together"
            ),
        ]
    )


def _find_disclosing_forms(
    texts: DataFrame, pairs: DataFrame, disclosure_limit: float
) -> DataFrame:
    """Return each ``entity`` with every term ``form``, exact or generalised, that discloses it."""
    all_terms = f"regexp_extract_all(text, r'{TERM_PATTERN}', 0)"
    forms = texts.selectExpr(f"explode({_term_form_hashes(all_terms)}) AS form")
    doc_frequencies = summarize(forms, ["form"], "count(*) AS with_form")

    information_content = f"ln({texts.count()} / with_entity)"
    pmi = f"ln(together / greatest(with_form, together)) + {information_content}"
    pair_counts = lookup(pairs, doc_frequencies, ["form"])
    return pair_counts.filter(
        f"{pmi} > 1e-9 AND {pmi} >= {disclosure_limit} * {information_content}"
    ).select("entity", "form")


def _find_term_spans(
    pii_texts: DataFrame, text_entities: DataFrame, disclosing_forms: DataFrame
) -> DataFrame:
    """Collect, per ``digest``, the spans of terms that disclose an entity mentioned in the text."""
    occurrences = pii_texts.selectExpr("digest", "inline(terms)").selectExpr(
        "*", "xxhash64(lower(value)) AS form"
    )
    disclosing_forms = broadcast_if_small(disclosing_forms, disclosing_forms.count())
    candidates = materialize(semi_join(occurrences, disclosing_forms, ["form"]))

    # A list may repeat one term next to thousands of entities, so deduplicate terms per text first.
    generalised_hash = f"xxhash64({_generalise_term('lower(value)')}) AS general"
    terms = candidates.selectExpr("digest", "form", generalised_hash).distinct()
    disclosing_terms = terms.join(disclosing_forms, "form").join(
        text_entities, ["digest", "entity"], "left_semi"
    )
    disclosing_prefixes = disclosing_forms.selectExpr(
        "entity", "form AS general", "true AS still_risky"
    )
    generalisation_flags = summarize(
        disclosing_terms.join(disclosing_prefixes, ["entity", "general"], "left"),
        ["digest", "form"],
        "count(still_risky) = 0 AS can_generalise",
    )
    terms_to_replace = candidates.join(generalisation_flags, ["digest", "form"])
    replacement = f"""if(can_generalise AND length(value) > {GENERALISED_PREFIX_LENGTH},
        {_generalise_term("value")}, '{REDACTION_PLACEHOLDER}')"""
    span = f"struct(start, 0 AS rank, end, '{TERM_KIND}' AS kind, {replacement} AS replacement)"
    return summarize(
        terms_to_replace, ["digest"], f"collect_list({span}) AS term_spans"
    )


def _apply_redactions(pii_texts: DataFrame, term_spans: DataFrame) -> DataFrame:
    mention_spans = """transform(mentions, _m -> named_struct('start', _m.start, 'rank', _m.rank,
        'end', _m.end, 'kind', _m.kind, 'replacement', '[' || upper(_m.kind) || ']'))"""
    spans = f"""transform(sort_array(concat({mention_spans}, coalesce(term_spans, array()))), _s ->
        named_struct('start', _s.start, 'end', _s.end, 'kind', _s.kind,
            'replacement', _s.replacement))"""
    redacted_text = replaced(
        "text", "spans", lambda span, length: f"{span}.replacement"
    )
    return (
        pii_texts.join(term_spans, "digest", "left")
        .selectExpr("digest", "text", f"{spans} AS spans")
        .selectExpr("digest", f"{redacted_text} AS text", "spans")
    )
