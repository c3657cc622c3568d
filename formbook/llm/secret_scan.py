"""Secret detection using known patterns and statistical randomness tests, in pure Spark SQL.

Each long token is tested against the null hypothesis that it was drawn uniformly from its
encoding's alphabet. Keys fit that hypothesis, while words, identifiers and paths don't.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_sort,
    cbrt,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    create_map,
    desc,
    floor,
    get,
    greatest,
    inline,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from formbook.llm.tasks import select_id_and_text
from formbook.runtime import pin

_ASSIGNMENT = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
_ASSIGNED_VALUE_CHARACTER = "[A-Za-z0-9+/_.=-]"

# Secret kind -> (search pattern, validation pattern that the entire match must satisfy).
KNOWN_PATTERNS = {
    "assign": (
        f"{_ASSIGNMENT}{_ASSIGNED_VALUE_CHARACTER}+",
        f"{_ASSIGNMENT}{_ASSIGNED_VALUE_CHARACTER}{{6,}}",
    ),
    "access": ("AKIA[A-Z0-9]{16,}", ".*"),
    "hex": ("[0-9a-f]{24,}", ".*"),
}
RANDOM = "random"
KINDS = [*KNOWN_PATTERNS, RANDOM]


@dataclass(frozen=True)
class _Encoding:
    """An encoding's token pattern and the number of symbols in each character class."""

    pattern: str
    digits: int
    letters_per_case: int
    cases: int = 1
    signs: int = 0


# The first matching encoding is used. Plain numbers are classified as hex and plain words as
# base62; both then fail the randomness tests because they use only part of the alphabet.
_ENCODINGS = {
    "hex": _Encoding("[0-9a-f]+|[0-9A-F]+", 10, 6),
    "base32": _Encoding("(?=.*[2-7])(?:[A-Z2-7]+|[a-z2-7]+)", 6, 26),
    "base36": _Encoding("(?=.*[0-9])(?:[A-Z0-9]+|[a-z0-9]+)", 10, 26),
    "base62": _Encoding("[A-Za-z0-9]+", 10, 26, cases=2),
    "base64": _Encoding(".*", 10, 26, cases=2, signs=2),
}
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_P_VALUE_BINS = 100


def find_secrets(
    docs: DataFrame, min_length: int = 20, max_fdr: float = 0.05
) -> DataFrame:
    """Return ``doc_id`` and the detected ``secrets`` for each row of ``docs`` (doc_id, text).

    ``secrets`` lists ``start``, ``end`` (in code points, exclusive) and ``kind``, sorted by start
    and then in ``KINDS`` order. Known pattern matches are always reported. Any other token of at
    least ``min_length`` characters is reported as ``random``, with its ``encoding`` and
    ``p_value``, if it passes the randomness tests. Thresholds are computed over the whole corpus,
    per encoding and length, to cap the estimated false discovery rate (FDR) at ``max_fdr``.

    Null or empty text yields an empty list. Texts are never truncated. Duplicate rows and null ids
    are preserved, and empty input returns no rows.
    """
    text = coalesce("text", lit(""))
    tokens = _find_matches(
        text, f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{min_length},}}={{0,2}}"
    )
    scanned = pin(
        select_id_and_text(docs).select(
            "doc_id",
            concat(*(_find_known_secrets(text, kind) for kind in KNOWN_PATTERNS)).alias(
                "known"
            ),
            transform(tokens, _score_token).alias("tested"),
        )
    )
    thresholds = _compute_fdr_thresholds(scanned.select(inline("tested")), max_fdr)
    random_tokens = F.filter(
        "tested", lambda token: _p_value_bin(token.p_value) >= thresholds[token.stratum]
    )
    findings = concat(
        "known", transform(random_tokens, lambda token: _build_finding(token, RANDOM))
    )
    return scanned.select(
        "doc_id", _drop_nested_findings(array_sort(findings)).alias("secrets")
    )


def _find_known_secrets(text: Column, kind: str) -> Column:
    pattern, validation_pattern = KNOWN_PATTERNS[kind]
    valid = F.filter(
        _find_matches(text, pattern),
        lambda match: match.value.rlike(f"^{validation_pattern}$"),
    )
    return transform(valid, lambda match: _build_finding(match, kind))


def _build_finding(span: Column, kind: str) -> Column:
    return struct(
        span.start.alias("start"),
        lit(KINDS.index(kind)).alias("rank"),
        span.end.alias("end"),
        lit(kind).alias("kind"),
        (span.encoding if kind == RANDOM else lit(None).cast("string")).alias(
            "encoding"
        ),
        (span.p_value if kind == RANDOM else lit(None).cast("double")).alias("p_value"),
    )


def _drop_nested_findings(sorted_findings: Column) -> Column:
    """Drop ``random`` findings that are fully contained in an earlier finding."""

    def filter_findings(findings: Column, max_ends: Column) -> Column:
        def should_keep(finding: Column, index: Column) -> Column:
            prev_max_end = coalesce(get(max_ends, index - 1), lit(0))
            return (finding.kind != RANDOM) | (finding.end > prev_max_end)

        return transform(
            F.filter(findings, should_keep), lambda x: x.dropFields("rank")
        )

    return _evaluate_once(
        sorted_findings,
        lambda findings: _evaluate_once(
            _prefix_scan(findings.end, greatest),
            lambda max_ends: filter_findings(findings, max_ends),
        ),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` for the leftmost non-overlapping matches.

    Spark doesn't return match offsets, so they are derived from cumulative match and gap lengths.
    """

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        lengths = zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = when(
            size(values) > 0, _prefix_scan(lengths, lambda a, b: a + b)
        ).otherwise(array())
        return zip_with(values, ends, build_span)

    def build_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    return _evaluate_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _score_token(match: Column) -> Column:
    """Return a token's span, encoding, p-value, stratum (encoding and log2 length) and hash."""

    def build_result(token: Column, encoding: Column) -> Column:
        name = encoding["name"]
        return struct(
            match.start.alias("start"),
            match.end.alias("end"),
            name.alias("encoding"),
            _p_value(token, encoding.symbols).alias("p_value"),
            concat_ws(":", name, floor(log2(F.length(token)))).alias("stratum"),
            xxhash64(token).alias("token_hash"),
        )

    return _evaluate_once(
        translate(match.value, "=", ""),
        lambda token: _evaluate_once(
            _detect_encoding(token), lambda encoding: build_result(token, encoding)
        ),
    )


def _detect_encoding(token: Column) -> Column:
    """Return the encoding ``name`` and ``symbols`` counts (digit, upper, lower, special)."""
    branches = []
    for name, encoding in _ENCODINGS.items():
        n_letters = encoding.letters_per_case
        has_uppercase = lit(encoding.cases == 2) | token.rlike("[A-Z]")
        n_upper = when(has_uppercase, n_letters).otherwise(0)
        n_lower = encoding.cases * n_letters - n_upper
        class_sizes = array(lit(encoding.digits), n_upper, n_lower, lit(encoding.signs))
        result = struct(lit(name).alias("name"), class_sizes.alias("symbols"))
        branches.append(when(token.rlike(f"^(?:{encoding.pattern})$"), result))
    return coalesce(*branches)


def _p_value(token: Column, class_sizes: Column) -> Column:
    """Return the combined p-value of four tests under the null hypothesis of a random token.

    Each test gives a z-score, so the sum of squares is approximately chi-squared with four degrees
    of freedom, whose survival function has a closed form.
    """
    alphabet_size = _sum_of_powers(class_sizes)
    class_probs = transform(class_sizes, lambda count: count / alphabet_size)
    codes = transform(
        split(token, ""), lambda character: F.ascii(character).cast("double")
    )
    z_scores = [
        _symbol_uniformity(token, alphabet_size),
        _class_uniformity(token, class_probs),
        _runs(token, class_probs),
        _evaluate_once(codes, _serial_correlation),
    ]
    return _evaluate_once(
        sum(z**2 for z in z_scores) / 2,
        lambda half_chi2: F.exp(-half_chi2) * (1 + half_chi2),
    )


def _symbol_uniformity(token: Column, alphabet_size: Column) -> Column:
    """Return the z-score of a chi-squared test for uniform symbol frequencies."""
    length = F.length(token)
    counts = transform(
        array_distinct(split(token, "")),
        lambda symbol: length - F.length(replace(token, symbol)),
    )
    return _normal_score(
        _sum_of_powers(counts, power=2) * alphabet_size / length - length,
        alphabet_size - 1,
    )


def _class_uniformity(token: Column, class_probs: Column) -> Column:
    """Run the chi-squared test on character classes, which has more power on short tokens."""
    class_patterns = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")
    counts = array(*(regexp_count(token, lit(pattern)) for pattern in class_patterns))
    expected = transform(class_probs, lambda prob: prob * F.length(token))
    terms = zip_with(
        counts, expected, lambda obs, exp: try_divide((obs - exp) ** 2, exp)
    )
    return _evaluate_once(
        array_compact(terms),
        lambda valid: _normal_score(_sum_of_powers(valid), size(valid) - 1),
    )


def _runs(token: Column, class_probs: Column) -> Column:
    """Return the runs test z-score. Words and identifiers have long runs of one character class."""
    n_runs = regexp_count(token, lit("[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+"))
    n_pairs = F.length(token) - 1
    p_same2 = _sum_of_powers(class_probs, 2)
    p_same3 = _sum_of_powers(class_probs, 3)
    variance = n_pairs * p_same2 * (1 - p_same2) + 2 * (n_pairs - 1) * (
        p_same3 - p_same2**2
    )
    return try_divide(n_runs - 1 - n_pairs * (1 - p_same2), sqrt(variance))


def _serial_correlation(codes: Column) -> Column:
    """Return the lag-1 autocorrelation z-score, which detects numeric and alphabetic sequences."""
    length = size(codes)
    next_codes = concat(F.slice(codes, 2, length), F.slice(codes, 1, 1))
    mean_correction = _sum_of_powers(codes) ** 2 / length
    covariance = (
        _sum_of_powers(zip_with(codes, next_codes, lambda a, b: a * b))
        - mean_correction
    )
    correlation = coalesce(
        try_divide(covariance, _sum_of_powers(codes, 2) - mean_correction), lit(1.0)
    )
    return (correlation + 1 / length) * sqrt(length)


def _normal_score(chi_squared: Column, dof: Column) -> Column:
    """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return (cbrt(chi_squared / dof) - 1 + variance) / sqrt(variance)


def _compute_fdr_thresholds(tokens: DataFrame, max_fdr: float) -> Column:
    """Return a map from each stratum to the lowest p-value bin to report.

    Random tokens have uniform p-values while the rest cluster near 0, so twice the count in the
    upper half estimates the number of random tokens (Storey, 2002). Any excess over their expected
    count above a threshold is treated as false positives. Bin 0 is never reported. Short tokens are
    harder to classify, so each length bucket (at most 32 per encoding) has its own threshold.
    """
    bins = tokens.groupBy("stratum", _p_value_bin(col("p_value")).alias("level"))
    histogram = bins.agg(count_distinct("token_hash").alias("n")).filter("level > 0")
    window = Window.partitionBy("stratum")
    is_upper_half = col("level") >= _P_VALUE_BINS // 2
    n_random = 2 * (1 + F.sum(when(is_upper_half, col("n")).otherwise(0)).over(window))
    n_reported = F.sum("n").over(window.orderBy(desc("level")))
    false_positives = n_reported - n_random * (1 - col("level") / _P_VALUE_BINS)
    # An excess within two standard errors is not evidence of false positives.
    meets_fdr = is_upper_half | (
        false_positives - 2 * sqrt(n_reported) <= max_fdr * n_reported
    )
    eligible_bins = (
        histogram.withColumn("allowed", meets_fdr).filter("allowed").groupBy("stratum")
    )
    entries = [
        lit(value) for row in eligible_bins.min("level").collect() for value in row
    ]
    return create_map(*entries).cast("map<string, int>")


def _p_value_bin(p_value: Column) -> Column:
    return floor(p_value * _P_VALUE_BINS)


def _sum_of_powers(values: Column, power: int = 1) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x**power)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of non-negative integers in O(n log n) by doubling the stride."""

    def scan_step(acc: Column, power: Column) -> Column:
        def combine_with_previous(current: Column, index: Column) -> Column:
            previous = get(acc, index - F.pow(2, power).cast("int"))
            return combine(current, coalesce(previous, lit(0)))

        return transform(acc, combine_with_previous)

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(initial) + 1))), initial, scan_step
        )

    return _evaluate_once(values, scan)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and apply ``func``; Spark otherwise recomputes it per lambda use."""
    return transform(array(value), lambda x: func(x))[0]
