"""Secret scans against plain regular expressions. Every credential here is made up for the test."""

import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextread.llm import queries
from nextread.llm.secret_scan import (
    BASE58,
    BASE62,
    BASE_RULES,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import collect_multiset, read_values_by_id, documents

# Secret kind -> (regex, capture group to check, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
KEYWORDS = [
    "token",
    "SECRET",
    "secre",
    "api_Key",
    "passwd",
    "to\u212aen",
    "AKIA",
    "akia",
]
FRAGMENTS = [
    *KEYWORDS,
    "=",
    ": ",
    '"',
    " ",
    "\n",
    "🙂",
    "İ",
    "01234567",
    "abcdef",
    "ABCDEFG",
]
BASE_SCANNER = SecretScanner(BASE_RULES)


def reference_findings(text):
    findings = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def spell(number, alphabet, length):
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(length))
    )


def make_fake_service_token():
    body = "MadeUp" * 5
    return f"npm_{body}{spell(zlib.crc32(body.encode()), BASE62, 6)}"


def make_fake_wallet_key():
    payload = bytes.fromhex("0488ade4") + bytes(74)
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return spell(int.from_bytes(payload + checksum), BASE58, 111)


def test_sample_corpus_matches_reference_findings(spark, sample_corpus):
    texts = read_values_by_id(sample_corpus, "documents")
    rows = queries.secret_findings(spark, sample_corpus).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        expected = reference_findings(texts[row.doc_id])
        spans = ["{}:{}:{}".format(*finding) for finding in expected]
        assert list(row[1:4]) == [
            sum(finding[0] == kind for finding in expected) for kind in REFERENCE_RULES
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_prefilter_has_no_false_negatives(text):
    assert BASE_SCANNER.scan(text) == reference_findings(text)


def test_ignores_keyword_inside_too_short_value():
    assert BASE_SCANNER.scan("token=secret: longenoughvalue") == []


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("service_token", make_fake_service_token()),
        ("wallet_key", make_fake_wallet_key()),
        ("card", "4111 1111 1111 1111"),
    ],
)
def test_requires_valid_checksum(kind, secret):
    assert SecretScanner().scan(f"🙂 {secret}.") == [(kind, 2, 2 + len(secret))]
    assert (
        SecretScanner().scan(f"🙂 {secret[:-1]}{'3' if secret.endswith('2') else '2'}.")
        == []
    )


def test_overlapping_findings_become_one_placeholder(spark):
    private_key = (
        "-----BEGIN EC PRIVATE KEY-----\nmade-up\n-----END EC PRIVATE KEY-----"
    )
    filler = "word " * 400_000
    docs = documents(
        spark,
        [
            (1, f'a token = "{"ab" * 10}" b {private_key} c'),
            (2, f"{filler}4111111111111111"),
        ],
    )
    assert [row.text for row in redact_secrets(docs).collect()] == [
        'a [SECRET]" b [SECRET] c',
        f"{filler}[SECRET]",
    ]
    kinds = [
        [finding.kind for finding in row.findings]
        for row in find_secrets(docs).collect()
    ]
    assert kinds == [["assign", "hex", "private_key"], ["hex", "card"]]


def test_clean_edge_case_rows_and_empty_input_are_unchanged(odd_docs, no_docs, plans):
    assert collect_multiset(redact_secrets(odd_docs)) == collect_multiset(odd_docs)
    assert plans[0].count("redact(") == 1
    assert collect_multiset(
        find_secrets(odd_docs).filter("size(findings) = 0").select("doc_id")
    ) == collect_multiset(odd_docs.select("doc_id"))
    assert find_secrets(no_docs).collect() == redact_secrets(no_docs).collect() == []
