"""Secret detection and redaction.

Aho-Corasick automata search for the keywords of all rules. A rule's regex is evaluated only at offsets where
one of its keywords starts, and formats that embed a checksum must also pass checksum validation.
"""

import hashlib
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextread.llm.batches import text_slices
from nextread.llm.columns import text_or_empty

# Translation tables applied before keyword search: lowercase the text, or mask lowercase hex digits as 0.
LOWERCASE_TABLE = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
HEX_MASK_TABLE = bytes.maketrans(b"0123456789abcdef", b"0" * 16)
# Alphabets of the two encodings used by checksummed keys.
BASE62 = digits + ascii_uppercase + ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    Every match of ``pattern`` must begin with one of the ``keywords`` after translation by ``view``. No keyword
    may contain another, so that keyword hits are reported in order of start offset.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool] = bool
    view: bytes = LOWERCASE_TABLE


class Finding(NamedTuple):
    """The span of a detected secret, as zero-based code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


def _decode_base_n(text: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), text, 0
    )


def _passes_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(
        match["checksum"], BASE62
    )


def _passes_base58check(match: re.Match) -> bool:
    value = _decode_base_n(match[0], BASE58)
    raw = value.to_bytes((value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def _passes_luhn(match: re.Match) -> bool:
    reversed_digits = [int(digit) for digit in reversed(match[0]) if digit in digits]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    ) % 10 == 0


# Formats without a checksum: assignments to credential-like names, cloud access key ids and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    SecretRule(
        "access", ("akia",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18
    ),
    SecretRule("hex", ("0" * 16,), r"[0-9a-f]{16,}", view=HEX_MASK_TABLE),
)
# GitHub and npm tokens, wallet extended private keys, payment card numbers and PEM private keys.
FORMAT_RULES = (
    SecretRule(
        "service_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(?:gh[pousr]|npm)_(?P<body>[A-Za-z0-9]{30})(?P<checksum>[A-Za-z0-9]{6})",
        _passes_crc32,
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv", "tprv"),
        rf"[xyzt]prv[{BASE58}]{{107}}",
        _passes_base58check,
    ),
    SecretRule(
        "card",
        ("0" * 15, "0000 0000", "0000-0000"),
        r"(?<!\w)(?<!\d[.-])(?:[2-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{4}|3[47]\d\d([ -]?)\d{6}\2\d{5})(?!\w)",
        _passes_luhn,
        HEX_MASK_TABLE,
    ),
    SecretRule(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY)-----(?:[^-]|-(?!----))++-----END \1-----",
    ),
)
RULES = BASE_RULES + FORMAT_RULES


class SecretScanner:
    """Scans text with compiled rules, using one automaton pass per view regardless of the number of rules."""

    def __init__(self, rules: Sequence[SecretRule] = RULES):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._automata = defaultdict(ahocorasick.Automaton)
        for rule_idx, rule in enumerate(rules):
            automaton = self._automata[rule.view]
            for keyword in rule.keywords:
                automaton.add_word(
                    keyword, (*automaton.get(keyword, ()), (rule_idx, len(keyword)))
                )
        for automaton in self._automata.values():
            automaton.make_automaton()

    def _keyword_hits(self, text: str) -> Iterator[tuple[int, int]]:
        ascii_bytes = text.encode("ascii", "replace")
        for view, automaton in self._automata.items():
            for last_pos, keywords in automaton.iter(
                ascii_bytes.translate(view).decode("ascii")
            ):
                yield from (
                    (last_pos + 1 - length, rule_idx) for rule_idx, length in keywords
                )

    def scan(self, text: str) -> list[Finding]:
        """Return each rule's leftmost non-overlapping matches that pass validation, sorted by start, then by rule."""
        matches, resume_at = [], [0] * len(self._rules)
        for start, rule_idx in self._keyword_hits(text):
            if start >= resume_at[rule_idx] and (
                match := self._patterns[rule_idx].match(text, start)
            ):
                resume_at[rule_idx] = match.end()
                if self._rules[rule_idx].is_valid(match):
                    matches.append((start, rule_idx, match.end()))
        return [
            Finding(self._rules[rule_idx].kind, start, end)
            for start, rule_idx, end in sorted(matches)
        ]

    def redact(self, text: str, placeholder: str) -> str:
        """Replace each finding with ``placeholder``, merging overlapping findings into one."""
        parts, cursor = [], 0
        for finding in self.scan(text):
            if finding.start >= cursor:
                parts += [text[cursor : finding.start], placeholder]
            cursor = max(cursor, finding.end)
        return "".join([*parts, text[cursor:]])


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Scan the full text of each row and return ``(doc_id, findings)``, without a shuffle.

    Findings are sorted by start offset, with ties broken by rule order. Null or empty text has no
    findings. Null and duplicate ids are preserved, and empty input returns no rows.
    """

    @F.arrow_udf(FINDINGS_SCHEMA)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(rules)
        finding_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        for texts in batches:
            yield pa.array(
                [scanner.scan(text.as_py()) for text in texts], pa.list_(finding_type)
            )

    return docs.select("doc_id", scan(text_or_empty()).alias("findings"))


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Redact the secrets that ``find_secrets`` detects in ``text``, keeping all rows and columns.

    If present, ``n_chars`` is recomputed for modified texts. Other rows, including those with null text, are unchanged.
    """

    @F.arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(rules)
        for batch in batches:
            for texts in (batch[chunk].to_pylist() for chunk in text_slices(batch)):
                yield pa.array(
                    [text and scanner.redact(text, placeholder) for text in texts],
                    pa.string(),
                )

    redacted = redact(F.make_valid_utf8("text"))
    n_chars = F.when(redacted != F.col("text"), F.length(redacted)).otherwise(
        F.col("n_chars")
    )
    return docs.withColumns(
        {"text": redacted} | ({"n_chars": n_chars} if "n_chars" in docs.columns else {})
    )
