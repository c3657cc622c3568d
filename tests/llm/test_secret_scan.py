"""All keys, tokens and passwords in this file are synthetic test data."""

import hashlib
import random
import re
import string

from formbook.llm import queries
from formbook.llm.secret_scan import find_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
    collect_sorted_tuples,
)

ALPHABETS = {
    "hex": "0123456789ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.ascii_lowercase + string.digits,
    "base62": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
}
NON_SECRET_TOKENS = [
    "internationalizationalism",
    "AbstractSingletonProxyFactoryBean",
    "usr/local/share/documentation/index",
    "this_is_a_long_snake_case_name_2",
    "a-readable-page-title-for-2024",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "31415926535897932384",
    "X" * 40,
    "G1" * 20,
    "-" * 30,
]


def find_known_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    keyword_pattern = "(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            rf"""(?ai){keyword_pattern}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def get_detection_flags(spark, tokens: list[str]) -> list[bool]:
    docs = documents(spark, ((n, f"😀 {token}, end") for n, token in enumerate(tokens)))
    secrets_by_doc = dict(find_secrets(docs).collect())
    doc_spans = [
        [(secret.start, secret.end) for secret in secrets_by_doc[n]]
        for n in range(len(tokens))
    ]
    assert all(
        spans in ([], [(2, 2 + len(token))])
        for spans, token in zip(doc_spans, tokens, strict=True)
    )
    return list(map(bool, doc_spans))


def test_known_patterns_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "😀",
        "AKIA",
        "x",
    ]
    parts += ["abc12", "0123456789abcdef", "TESTTEST", "token=", "secret: '"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token:token :abcdefg",
        "é passwd=made-up " * 20_000,
        "0f" * 200_000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    expected = []
    for doc_id, text in rows:
        spans = find_known_secret_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    actual = [
        (
            *row[:-1],
            ",".join(
                span for span in row[-1].split(",") if not span.startswith("random")
            ),
        )
        for row in collect_sorted_tuples(queries.secret_scan(spark, str(tmp_path)))
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_detects_random_keys_in_each_encoding_without_false_positives(spark):
    rng = random.Random(1)
    lengths = [20, 32, 44, 120] * 25
    keys = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in ALPHABETS.values()
        for n in lengths
    ]
    detected = get_detection_flags(spark, [*NON_SECRET_TOKENS, *keys])
    assert detected[: len(NON_SECRET_TOKENS)] == [False] * len(NON_SECRET_TOKENS)
    for start in range(len(NON_SECRET_TOKENS), len(detected), len(lengths)):
        assert sum(detected[start : start + len(lengths)]) >= 0.9 * len(lengths)


def test_many_borderline_tokens_raise_threshold_for_their_length_only(spark):
    rng = random.Random(2)
    keys = ["".join(rng.choices(ALPHABETS["base62"], k=n)) for n in [24, 80] * 1000]
    scored = find_secrets(documents(spark, enumerate(keys))).selectExpr(
        "doc_id", "inline(secrets)"
    )
    p_values = {keys[row.doc_id]: row.p_value for row in scored.collect()}
    short_keys, long_keys = (
        [k for k, p in p_values.items() if len(k) == n and p < 0.1] for n in (24, 80)
    )
    high_confidence_key = max(keys[::2], key=lambda key: p_values.get(key, 0))
    detected = get_detection_flags(
        spark, [high_confidence_key, long_keys[0], *short_keys]
    )
    assert detected[:2] == [True, True]
    assert sum(detected[2:]) < len(short_keys) / 4


def test_finds_no_secrets_in_plain_prose_or_empty_input(spark):
    assert collect_sorted_tuples(
        find_secrets(documents(spark, [(1, prose(1, 500))]))
    ) == [(1, [])]
    assert find_secrets(documents(spark, [])).isEmpty()
