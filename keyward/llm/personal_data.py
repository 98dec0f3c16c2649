"""Detect and redact personally identifiable information (PII) using only built-in Spark functions.

Strict rules detect email addresses, IP addresses, card numbers and phone numbers. Their matches also seed pattern
bootstrapping: every candidate identifier is extracted with its surrounding words, contexts that mostly contain
seeds of one kind become trusted patterns, and the other identifiers in those contexts are labelled with that kind
wherever they occur. For example, the context "call me on" picks up local numbers that have no country code.
Credentials have no rule. They are seeded from well-known key formats and values assigned to names like `password`.

The rules match adjacent numbers, such as a card number and its expiry date, as a single number and reject it.
Candidate identifiers are tokenized more finely, so each of those numbers is also validated on its own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyward.llm.bootstrapping import BootstrapConfig, bootstrap
from keyward.llm.rows import left_join_lookup, unique_column_name, with_struct_fields
from keyward.llm.spans import bind_once, find_regex_matches, replace_spans
from keyward.llm.tables import document_text
from keyward.operators.keyed import lookup_join
from keyward.sources.workspace import materialize


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and passes the Luhn check."""

    def to_luhn_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), to_luhn_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


@dataclass(frozen=True)
class _DetectionRule:
    kind: str
    pattern: str
    accepts: Callable[[Column], Column]


# Rule order breaks ties between spans with the same start. The lookbehinds and possessive quantifiers do not
# affect what matches; they prevent quadratic backtracking and stack overflows on long runs of letters or digits.
_DETECTION_RULES = (
    _DetectionRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    _DetectionRule(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    _DetectionRule("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    _DetectionRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
)
PII_KINDS = [rule.kind for rule in _DETECTION_RULES]

# Four groups of four digits. Requiring a card issuer prefix avoids matching a list of years.
_GROUPED_CARD_REGEX = r"(?=2[2-7]|[3-6])[0-9]{4}(?:[ -][0-9]{4}){3}(?! [0-9]{4}\b)"
# A number that a space is enough to delimit: a long run of digits, a grouped card number, or a dotted quad.
_COMPLETE_NUMBER_REGEX = rf"(?:[0-9]{{12,}}+|{_GROUPED_CARD_REGEX}|[0-9]{{1,3}}+(?:\.[0-9]{{1,3}}+){{3}})(?![./-]?\w)"
# The next digit of a number. Stops where a complete number starts, unless it directly follows a country code.
_NEXT_DIGIT_REGEX = rf"(?!(?<!\+[0-9]{{1,3}})[()./-]? {_COMPLETE_NUMBER_REGEX})[ ()./-]{{0,2}}+[0-9](?![A-Za-z_])"
# Candidate identifiers: an address with a literal or obfuscated at sign, a number with seven or more digits,
# or a code of eight or more characters that contains a digit.
_AT_SIGN_REGEX = r"(?:@| ?[\[(]at[\])] ?)"
_IDENTIFIER_REGEX = "|".join(
    (
        rf"(?<![\w.%+-])[\w.%+-]++{_AT_SIGN_REGEX}[\w-]++(?:\.[\w-]++)*+",
        rf"(?<![\w+])(?:{_COMPLETE_NUMBER_REGEX}|\+?\(?[0-9](?:{_NEXT_DIGIT_REGEX}){{6,}}+(?!\w))",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])\w[\w-]{7,}+",
    )
)
# The published formats of AWS access keys and of GitHub, Slack and Stripe tokens.
_KNOWN_API_KEY_REGEX = r"\A(?:A[KS]IA[0-9A-Z]{16}|gh[pousr]_\w{36,}|xox[abprs]-[\w-]{10,}|[rs]k_live_\w{16,})\z"
_CREDENTIAL_ASSIGNMENT_REGEX = (
    r"""(?i)(?:password|passwd|secret|token|api[ _-]?key)["']? ?[=:] ?["']?\z"""
)
_IDENTIFIER_PREFILTER_REGEX = r"[0-9@\[(]"
_CONTEXT_CHARS = 64
_SPANS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add `rule_spans` (strict rule matches) and `spans` (rule matches plus bootstrapped matches) to every row.

    Both are arrays of `(kind, start, end)` with end-exclusive code point offsets, sorted by start and then in
    `PII_KINDS` order. Each rule takes its leftmost non-overlapping matches and drops the invalid ones; spans of
    different kinds may overlap. `seeds` optionally supplies additional known identifiers as `(value, kind)`,
    including kinds that have no rule.

    A null or empty text has no spans. Identical texts get identical spans, and duplicates add no weight to a pattern.
    """
    result_col = unique_column_name(docs, "found")
    return with_struct_fields(
        _with_pii_spans(docs, seeds, settings, result_col), F.col(result_col)
    ).drop(result_col)


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder for its kind, such as `[EMAIL]`.

    All rows and columns are preserved. Overlapping spans are merged into one placeholder. Texts without spans,
    including nulls, are left unchanged.
    """
    result_col = unique_column_name(docs, "found")

    def redact_text(spans: Column) -> Column:
        redacted = replace_spans(
            document_text(),
            spans,
            lambda span: F.format_string("[%s]", F.upper(span["kind"])),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(
            F.col("text").cast("string")
        )

    annotated = _with_pii_spans(docs, seeds, settings, result_col)
    return annotated.withColumn(
        "text", bind_once(F.col(result_col)["spans"], redact_text)
    ).drop(result_col)


def _with_pii_spans(
    docs: DataFrame, seeds: DataFrame | None, settings: BootstrapConfig, result_col: str
) -> DataFrame:
    """Add a struct column named `result_col` with the fields `rule_spans` and `spans`."""
    mentions = materialize(_extract_mentions(docs), "mentions")
    edges = materialize(
        mentions.select(F.explode("patterns").alias("pattern"), "value").distinct(),
        "edges",
    )
    known_identifiers = bootstrap(edges, _build_seeds(mentions, seeds), settings)
    new_mentions = lookup_join(
        mentions.where(~F.col("is_settled")), known_identifiers, "value", "inner"
    )
    spans_by_digest = new_mentions.groupBy("digest").agg(
        F.collect_set(F.struct("kind", "start", "end")).alias("spans")
    )

    def build_result(rule_spans: Column) -> Column:
        merged = F.when(
            F.col(result_col).isNotNull(),
            _sort_and_deduplicate_spans(F.concat(rule_spans, F.col(result_col))),
        ).otherwise(rule_spans)
        return F.struct(rule_spans.alias("rule_spans"), merged.alias("spans"))

    # Compute all text-derived columns before the join, so the text is shuffled only if the caller selects it.
    digest_col = unique_column_name(docs, "digest")
    rule_spans_col = unique_column_name(docs, "ruled")
    scanned = docs.withColumns(
        {
            digest_col: F.sha1(document_text()),
            rule_spans_col: bind_once(document_text(), _find_rule_spans),
        }
    )
    joined = left_join_lookup(
        scanned,
        F.col(digest_col),
        materialize(spans_by_digest, "discoveries"),
        result_col,
    )
    return joined.withColumn(
        result_col, bind_once(F.col(rule_spans_col), build_result)
    ).drop(digest_col, rule_spans_col)


def _find_rule_spans(text: Column) -> Column:
    def apply_rule(rule: _DetectionRule) -> Column:
        valid_matches = F.filter(
            find_regex_matches(text, rule.pattern),
            lambda match: rule.accepts(match["value"]),
        )
        return F.transform(
            valid_matches,
            lambda match: F.struct(F.lit(rule.kind), match["start"], match["end"]),
        ).cast(_SPANS_SCHEMA)

    spans = _sort_and_deduplicate_spans(F.concat(*map(apply_rule, _DETECTION_RULES)))
    return F.when(text.rlike("[0-9@]"), spans).otherwise(F.array().cast(_SPANS_SCHEMA))


def _sort_and_deduplicate_spans(spans: Column) -> Column:
    """Sort spans by start and then kind, and remove duplicates. Kinds that have no rule sort last."""

    def add_sort_key(span: Column) -> Column:
        rank = -F.array_position(F.lit(PII_KINDS[::-1]), span["kind"])
        return F.struct(
            span["start"].alias("start"), rank.alias("rank"), span.alias("span")
        )

    def deduplicate(sorted_spans: Column) -> Column:
        return F.filter(
            sorted_spans, lambda span, i: ~span.eqNullSafe(F.get(sorted_spans, i - 1))
        )

    return bind_once(
        F.sort_array(F.transform(spans, add_sort_key))["span"], deduplicate
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return `(digest, value, start, end, seed_kind, is_settled, patterns)` for each candidate identifier in each text.

    `is_settled` is true if the strict rules already detect the mention at that position.
    """
    texts = docs.select(document_text().alias("text")).where(
        F.col("text").rlike(_IDENTIFIER_PREFILTER_REGEX)
    )
    # Compute the digest in a separate projection to avoid recomputing it for each mention.
    candidates = texts.select(F.sha1("text").alias("digest"), "text").select(
        "digest",
        F.inline(find_regex_matches(F.col("text"), _IDENTIFIER_REGEX, _CONTEXT_CHARS)),
    )
    value = F.col("value")
    before = F.col("before")
    after = F.col("after")
    credential_kind = F.when(
        value.rlike(_KNOWN_API_KEY_REGEX) | before.rlike(_CREDENTIAL_ASSIGNMENT_REGEX),
        "secret",
    )
    rule_kinds = (
        F.when(
            F.exists(F.regexp_extract_all(value, F.lit(r.pattern), 0), r.accepts),
            r.kind,
        )
        for r in _DETECTION_RULES
    )
    may_adjoin_number = before.rlike(r"(?:\A|[0-9])[ ().-]++\z") | after.rlike(
        r"\A[ ().-]++(?:[0-9]|\z)"
    )
    derived_columns = {
        "is_settled": F.coalesce(
            F.col("seed_kind").isin(PII_KINDS) & ~may_adjoin_number, F.lit(False)
        ),
        "patterns": _context_patterns(value, before, after),
    }
    labelled = candidates.withColumn(
        "seed_kind", F.coalesce(credential_kind, *rule_kinds)
    )
    return labelled.withColumns(derived_columns).drop("before", "after")


def _context_patterns(value: Column, before: Column, after: Column) -> Column:
    """Build context patterns from a placeholder for the value's shape and its neighbouring words.

    The patterns use one word before, two words before, two words after, and one word on each side.
    """
    shape = (
        F.when(value.rlike(_AT_SIGN_REGEX), "<address>")
        .when(value.rlike("[A-Za-z]"), "<code>")
        .otherwise("<number>")
    )
    left, right = (
        F.regexp_extract_all(F.lower(context), F.lit(r"\p{L}+"), 0)
        for context in (before, after)
    )
    window = [
        F.try_element_at(words, F.lit(index))
        for words, index in ((left, -2), (left, -1), (right, 1), (right, 2))
    ]
    window.insert(2, shape)
    patterns = (
        F.concat(*(F.concat(word, F.lit(" ")) for word in window[start:stop]))
        for start, stop in ((1, 3), (0, 3), (2, 5), (1, 4))
    )
    return F.array_compact(F.array(*patterns))


def _build_seeds(mentions: DataFrame, extra_seeds: DataFrame | None) -> DataFrame:
    """Combine rule matches, recognized credentials and `extra_seeds` into `(value, kind)`, deduplicated by value."""
    seeds = mentions.select("value", F.col("seed_kind").alias("kind"))
    if extra_seeds is not None:
        seeds = seeds.union(extra_seeds.select("value", "kind"))
    return seeds.dropna().groupBy("value").agg(F.min("kind").alias("kind"))
