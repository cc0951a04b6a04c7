"""Detect credentials and classify them as leaks or examples by how widely they occur. Uses only DataFrame functions.

Regex rules extract candidates in a single pass over the texts, after which only their hashes and lengths are kept.
Distinct repositories and owners are counted per hash across the corpus. A value shared by unrelated owners is assumed
to come from documentation, while a random-looking value with a single owner is probably a live credential.
"""

import codecs
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    decode,
    encode,
    inline,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from counterflow.llm.columns import bind_once, text_or_empty
from counterflow.operators.joins import lookup_join
from counterflow.workspace import staged

LIVE = "live"
SHARED = "shared"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"

MASK = "<secret>"


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose matches must be non-empty and end with the secret, captured by group `value_group`.

    Matches do not overlap, and secrets shorter than `min_chars` are dropped. Matches of a `conclusive` rule are
    always reported; other matches are reported only if their verdict is `live` or `shared`.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_chars: int = 1
    conclusive: bool = True


# Assignments to credential-like names, cloud access key ids, hex strings, URL passwords, and long mixed-case tokens.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule(
        "url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1, 8, conclusive=False
    ),
    SecretRule(
        "token",
        r"(?<![\w-])(?=[\w-]{24})(?=[\w-]*[a-z])(?=[\w-]*[A-Z])(?=[\w-]*\d)[\w-]++",
        conclusive=False,
    ),
)

# Common placeholders used instead of real credentials.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|xxxxx|12345678"
)
_MIN_DISTINCT_CHARS = 7


@dataclass(frozen=True)
class SpreadThreshold:
    """Thresholds for classifying a value as a widely copied example.

    A value qualifies with at least `owners` owners, or with multiple owners and at least `repositories` repositories.
    """

    owners: int = 3
    repositories: int = 10

    def verdict(self) -> Column:
        n_owners = col("n_owners")
        n_repositories = col("n_repositories")
        return (
            when(
                (n_owners >= self.owners)
                | ((n_owners > 1) & (n_repositories >= self.repositories)),
                EXAMPLE,
            )
            .when(~col("looks_live"), PLACEHOLDER)
            .when(n_owners > 1, SHARED)
            .otherwise(LIVE)
        )


DEFAULT_SPREAD_THRESHOLD = SpreadThreshold()


@dataclass(frozen=True)
class SecretScan:
    """Results of a secret scan. Neither DataFrame contains plaintext secrets.

    `documents` has the `doc_id` and `findings` of every input row, with findings sorted by start and then by rule.
    Each finding has `kind`, the secret's `start` and `end` offsets in code points, `conclusive`, `value_hash` and
    `verdict`. The full regex match, such as an assignment including its name, spans `match_start` to `end`.
    `values` has `n_matches`, `n_repositories`, `n_owners` and the `verdict` for each distinct `value_hash`.
    """

    documents: DataFrame
    values: DataFrame


def scan_secrets(
    docs: DataFrame,
    owner: Column,
    repository: Column,
    rules: Sequence[SecretRule] = RULES,
    threshold: SpreadThreshold = DEFAULT_SPREAD_THRESHOLD,
) -> SecretScan:
    """Scan each document's full `text` for secrets. Same-named repositories of different owners are distinct.

    A null text is treated as empty, and a null owner or repository as a regular value. Rows with null or duplicate
    ids each get their own result, and duplicate rows do not increase owner or repository counts. Empty input yields
    empty output. A task holds one text and its matches at a time, so memory is a small multiple of the longest text.
    """
    scanned = staged(_find_candidates(docs, owner, repository, rules))
    candidates = scanned.filter(col("rule_no").isNotNull())
    value_stats = staged(
        _holders(candidates.filter("long_enough")).withColumn(
            "verdict", threshold.verdict()
        )
    )

    # Most values occur in a single repository, so leave them out of the lookup and default their counts to 1.
    multi_repo_values = value_stats.filter(col("n_repositories") > 1).select(
        "value_hash", "n_repositories", "n_owners"
    )
    with_counts = lookup_join(
        candidates, multi_repo_values, ["value_hash"], "left"
    ).fillna(1, ["n_repositories", "n_owners"])
    matched_docs = _group_findings_by_document(
        with_counts.withColumn("verdict", threshold.verdict())
    )
    empty_findings = (
        array().cast(matched_docs.schema["findings"].dataType).alias("findings")
    )
    unmatched_docs = scanned.filter(col("rule_no").isNull()).select(
        "doc_id", empty_findings
    )
    return SecretScan(
        matched_docs.unionByName(unmatched_docs), value_stats.drop("looks_live")
    )


def mask_secrets(
    docs: DataFrame,
    owner: Column,
    repository: Column,
    verdicts: Sequence[str] = (LIVE, SHARED),
    mask: str = MASK,
    rules: Sequence[SecretRule] = RULES,
    threshold: SpreadThreshold = DEFAULT_SPREAD_THRESHOLD,
) -> DataFrame:
    """Replace secrets in `text` whose verdict is in `verdicts` with `mask`, preserving all rows and columns.

    By default, leaks are masked while examples and placeholders are kept. Overlapping or adjacent findings share one
    mask. A null text stays null, duplicate texts are masked identically regardless of id, and empty input yields no
    rows. Each text is masked in a single pass, using a small multiple of its length in memory. Texts are shuffled
    only if there are too many spans to broadcast.
    """
    text_hash = unhex(sha2(text_or_empty(), 256))
    scan_input = docs.select(
        text_hash.alias("doc_id"),
        "text",
        owner.alias("owner"),
        repository.alias("repository"),
    )
    scanned = scan_secrets(
        scan_input, col("owner"), col("repository"), rules, threshold
    ).documents
    findings_to_mask = F.filter(
        "findings", lambda finding: finding.verdict.isin(list(verdicts))
    )
    ends = sort_array(findings_to_mask.end).alias("ends")
    spans = scanned.select(
        col("doc_id").alias("text_hash"), findings_to_mask.start.alias("starts"), ends
    )
    spans_to_mask = spans.filter(size("starts") > 0).distinct()

    keyed = docs.select(struct("*").alias("row"), text_hash.alias("text_hash"))
    masked = when(isnull("starts"), col("row.text")).otherwise(
        _mask_spans(col("row.text"), mask)
    )
    row = col("row").withField("text", masked)
    return lookup_join(keyed, spans_to_mask, ["text_hash"], "left").select(
        inline(array(row))
    )


def expand_to_full_matches(
    findings: Column, rules: Sequence[SecretRule] = RULES
) -> Column:
    """Expand each conclusive finding to its full match, then re-sort the findings by start and rule."""
    kinds = lit([rule.kind for rule in rules])

    def expand_finding(finding: Column) -> Column:
        start = when(finding.conclusive, finding.match_start).otherwise(finding.start)
        return struct(
            start,
            array_position(kinds, finding.kind),
            finding.withField("start", start).alias("finding"),
        )

    return sort_array(transform(findings, expand_finding)).finding


def format_spans(findings: Column) -> Column:
    """Format findings as a comma-separated list of `kind:start:end`."""
    return array_join(
        transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        ),
        ",",
    )


def _mask_spans(text: Column, mask: str) -> Column:
    """Mask the spans given by the sorted `starts` and `ends`, keeping any text between an end and the next start.

    Segments are sliced from the UTF-32 encoding, whose fixed width gives constant-time access to a code point.
    """
    gap_starts = array_prepend("ends", 0)
    gap_ends = array_append("starts", length(text))
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: struct(start.alias("at"), (end - start).alias("n_chars")),
    )
    retained_gaps = F.filter(
        gaps, lambda gap, i: (gap.n_chars > 0) | (i == 0) | (i == size("starts"))
    )
    # Decoding strips a leading byte order mark (BOM), so prepend one to preserve any BOM in the text itself.
    bom = lit(codecs.BOM_UTF32_BE)

    def apply_mask(utf32_text: Column) -> Column:
        segments = transform(
            retained_gaps,
            lambda gap: substring(utf32_text, 4 * gap.at + 1, 4 * gap.n_chars),
        )
        return array_join(
            transform(segments, lambda segment: decode(concat(bom, segment), "UTF-32")),
            mask,
        )

    return bind_once(encode(text, "UTF-32"), apply_mask)


def _find_candidates(
    docs: DataFrame, owner: Column, repository: Column, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return one row per match, plus a row with a null `rule_no` for each document with no matches."""
    matches = concat(
        *(
            _find_rule_matches(text_or_empty(), rule, rule_no)
            for rule_no, rule in enumerate(rules)
        )
    )
    repository_key = xxhash64(owner).alias("owner"), xxhash64(repository).alias(
        "repository"
    )
    rows = docs.select(
        monotonically_increasing_id().alias("row_no"), "doc_id", *repository_key, "text"
    )
    value = col("value")
    derived_columns = {
        "n_chars": length(value),
        "long_enough": length(value)
        >= lit([rule.min_chars for rule in rules])[col("rule_no")],
        "value_hash": unhex(sha2(value, 256)),
        "looks_live": _looks_live(value),
    }
    exploded = rows.select("*", posexplode_outer(matches).alias("match_no", "match"))
    return (
        exploded.select("*", "match.*")
        .withColumns(derived_columns)
        .drop("text", "match", "value")
    )


def _find_rule_matches(text: Column, rule: SecretRule, rule_no: int) -> Column:
    """Return a rule's matches, each with its length and `advance`, the offset of its end from the previous match's end.

    Spark does not return match offsets, so they are derived from the gaps left by splitting on the same pattern.
    """

    def to_match_struct(fields: Column) -> Column:
        return struct(
            lit(rule_no).alias("rule_no"),
            lit(rule.kind).alias("kind"),
            lit(rule.conclusive).alias("conclusive"),
            fields["0"].alias("advance"),
            fields["1"].alias("value"),
            fields["2"].alias("n_matched"),
        )

    def locate_matches(full_matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(full_matches))
        end_deltas = zip_with(
            gaps, full_matches, lambda gap, match: length(gap) + length(match)
        )
        values = regexp_extract_all(text, lit(rule.pattern), rule.value_group)
        match_fields = arrays_zip(
            end_deltas, values, transform(full_matches, lambda match: length(match))
        )
        return when(
            size(full_matches) > 0, transform(match_fields, to_match_struct)
        ).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(rule.pattern), 0), locate_matches)


def _looks_live(value: Column) -> Column:
    has_enough_distinct_chars = (
        size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARS
    )
    return (
        value.rlike("[A-Za-z]")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
        & has_enough_distinct_chars
    )


def _holders(candidates: DataFrame) -> DataFrame:
    """Count the matches, distinct repositories and distinct owners of each value.

    Each step drops one grouping key and pre-aggregates before its shuffle, so common values do not become hot keys.
    """
    value_keys = ("value_hash", "looks_live")
    n_matches = F.sum("n_matches").alias("n_matches")
    return (
        candidates.groupBy(*value_keys, "owner", "repository")
        .agg(count("*").alias("n_matches"))
        .groupBy(*value_keys, "owner")
        .agg(n_matches, count("*").alias("n_repositories"))
        .groupBy(*value_keys)
        .agg(
            n_matches,
            F.sum("n_repositories").alias("n_repositories"),
            count("*").alias("n_owners"),
        )
    )


def _group_findings_by_document(classified_matches: DataFrame) -> DataFrame:
    """Compute offsets and collect findings per document, dropping inconclusive ones contained in a conclusive one."""
    end = F.sum("advance").over(
        Window.partitionBy("row_no", "rule_no").orderBy("match_no")
    )
    covered_until = F.max(when(col("conclusive"), col("end"))).over(
        Window.partitionBy("row_no").orderBy("start")
    )
    is_new_leak = col("verdict").isin(LIVE, SHARED) & (
        col("end") > zeroifnull(covered_until)
    )
    match_start = (col("end") - col("n_matched")).alias("match_start")
    finding = struct(
        "kind", "start", "end", "conclusive", "value_hash", "verdict", match_start
    ).alias("finding")
    sorted_findings = sort_array(
        collect_list(when(col("reported"), struct("start", "rule_no", finding)))
    )
    return (
        classified_matches.repartition("row_no")
        .withColumns({"end": end, "conclusive": col("conclusive") & col("long_enough")})
        .withColumn("start", col("end") - col("n_chars"))
        .withColumn("reported", col("long_enough") & (col("conclusive") | is_new_leak))
        .groupBy("row_no", "doc_id")
        .agg(sorted_findings.finding.alias("findings"))
        .drop("row_no")
    )
