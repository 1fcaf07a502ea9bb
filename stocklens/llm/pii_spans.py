"""PII span detection: high-confidence spans, candidate spans, and classifier features.

All patterns run in linear time on any input.
"""

import ipaddress
import re
from collections.abc import Collection
from typing import NamedTuple

import regex

from stocklens.session import register_pickle_by_value

register_pickle_by_value(__name__)

PII_KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret")
CONTEXT_CHARS = 40


class Span(NamedTuple):
    """A half-open range of code points, ``[start, end)``."""

    kind: str
    start: int
    end: int


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn check used for payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if the IBAN is valid."""
    compact = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97


def _is_ip(value: str) -> bool:
    if ":" not in value:
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    try:
        return bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


FORMAT_VALIDATORS = {
    "email": lambda value: "@" in value,
    "ip": _is_ip,
    "card": lambda value: 12 <= len(_extract_digits(value)) <= 19
    and passes_luhn(_extract_digits(value)),
    "phone": lambda value: 9 <= len(_extract_digits(value)) <= 15,
    "iban": lambda value: iban_remainder(value) == 1,
    "ssn": lambda value: not value.startswith(("000", "666", "9")),
    "secret": lambda value: value.startswith(
        ("AKIA", "AIza", "ghp_", "sk-", "sk_live_", "xoxb-")
    ),
}

# Matches that pass format validation are always treated as PII. (*SKIP) prevents a failed run of
# characters from being retried at every position.
HIGH_CONFIDENCE_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# High-recall, low-precision patterns. Matches may overlap, even within the same PII kind.
_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_DOMAIN_PATTERN = rf"[\w-]{{1,63}}+(?:{_DOT}[\w-]{{2,63}}){{1,6}}"
_BASE_CANDIDATE_PATTERNS = [
    ("email", rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}{_DOMAIN_PATTERN}"),
    ("ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    ("card", r"(?<!\w)[0-9]{4}([ .-]?)[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{3,4})?(?!\w)"),
    (
        "phone",
        r"(?<!\w)(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ ./-]?)[0-9]{3,4}[ .-]?[0-9]{3,4}(?!\w)",
    ),
    ("phone", r"(?<!\w)0[0-9](?:[ .][0-9]{2}){4}(?!\w)"),
    ("iban", r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)"),
    ("ssn", r"(?<!\w)[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?!\w)"),
    ("secret", r"(?a)(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}"),
    ("secret", r"""(?<=[:=] ?["']?)[^\s"':=,;]{6,}+"""),
]

# Context keywords that indicate each PII kind, or a non-sensitive number or code.
CUES = {
    "email": "email e-mail mail contact write reach courriel correo",
    "ip": "ip ipv6 host address client server login",
    "card": "card visa mastercard amex credit debit payment karte carte tarjeta",
    "phone": "phone tel telephone call mobile cell fax telefon téléphone teléfono",
    "iban": "iban account bank transfer konto compte cuenta",
    "ssn": "ssn social security taxpayer",
    "secret": "password passwd pwd secret token key apikey bearer credential passwort contraseña",
    "harmless": "order invoice ref reference isbn serial version build commit checksum hash sha "
    "uuid tracking part item total amount price date time timestamp ticket",
}
CUE_WORDS = {kind: frozenset(words.split()) for kind, words in CUES.items()}

# Cues after which even an ordinary word may be a password, possessives that indicate ownership,
# and common words that describe a password without revealing it.
PASSWORD_CUES = ("password", "passwd", "pwd", "passwort", "contraseña")
POSSESSIVES = ("my", "our", "his", "her", "their")
PREDICATES = (
    *(
        "correct",
        "incorrect",
        "invalid",
        "missing",
        "optional",
        "secret",
        "secure",
        "strong",
    ),
    *(
        "changed",
        "encrypted",
        "expired",
        "hashed",
        "needed",
        "required",
        "stored",
        "unknown",
    ),
)

# Capture the word after a cue such as "password" or "password is", excluding a trailing period.
_CUED_SECRET_PATTERN = (
    rf"(?i)(?<!\p{{L}})(?:{'|'.join(CUES['secret'].split())})(?:[ \t]++is)?[ \t]++"
    r"""["']?(?P<value>[^\s"':=,;]{5,}[^\s"':=,;.])"""
)
CANDIDATE_PATTERNS = [
    (kind, regex.compile(pattern))
    for kind, pattern in [*_BASE_CANDIDATE_PATTERNS, ("secret", _CUED_SECRET_PATTERN)]
]

# Prefilter: spans never cross lines, so lines without a trigger (case-insensitive) can be skipped.
_TRIGGER_PATTERN = re.compile(r"[0-9@:=\[(]")
_TRIGGER_WORDS = (" dot ", *CUE_WORDS["secret"])


def _has_pii_trigger(text: str) -> bool:
    return bool(_TRIGGER_PATTERN.search(text)) or any(
        map(text.lower().__contains__, _TRIGGER_WORDS)
    )


def propose_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Return the high-confidence spans and the candidate spans that need classification."""
    high_confidence, candidates, offset = [], {}, 0
    for line in text.split("\n") if _has_pii_trigger(text) else []:
        if _has_pii_trigger(line):
            for kind, pattern in HIGH_CONFIDENCE_PATTERNS.items():
                matches = (
                    match
                    for match in pattern.finditer(line)
                    if FORMAT_VALIDATORS[kind](match[0])
                )
                high_confidence += [
                    Span(kind, offset + m.start(), offset + m.end()) for m in matches
                ]
            for kind, pattern in CANDIDATE_PATTERNS:
                for match in pattern.finditer(line, overlapped=True):
                    start, end = match.span(pattern.groupindex.get("value", 0))
                    candidates[Span(kind, offset + start, offset + end)] = None
        offset += len(line) + 1
    return high_confidence, list(candidates)


def _distance_to_last_cue(cues: Collection[str], words: list[str]) -> int:
    """Return the number of words after the last cue, or ``CONTEXT_CHARS`` if there is no cue."""
    return next(
        (i for i, word in enumerate(reversed(words)) if word in cues), CONTEXT_CHARS
    )


def extract_span_features(text: str, span: Span) -> list[float]:
    """Build a candidate span's feature vector from its kind, format and context."""
    value = text[span.start : span.end]
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + 2]
    digit_groups = re.findall("[0-9]+", value) or [""]
    words = re.findall(r"[^\W\d_]+(?:-mail|6)?", before.lower())
    pii_cue_dist, harmless_cue_dist = (
        _distance_to_last_cue(CUE_WORDS[k], words) for k in (span.kind, "harmless")
    )
    format_features = [
        FORMAT_VALIDATORS[span.kind](value),
        len(value),
        sum(map(len, digit_groups)),
        sum(map(len, digit_groups)) / len(value),
        len(digit_groups),
        len(digit_groups[0]),
        len(digit_groups[-1]),
        *(value.count(separator) for separator in " -./:"),
        value.startswith("0"),
        bool(re.search(r"[\[(]", value)),
        bool(re.search(r"(?i)\bdot\b", value)),
        bool(re.fullmatch("[0-9A-Fa-f]+", value)),
        value not in (value.lower(), value.upper()),
        value.isalpha() and value.lower() not in PREDICATES,
        "_" in value,
    ]
    context_features = [
        pii_cue_dist,
        harmless_cue_dist,
        pii_cue_dist < harmless_cue_dist,
        _distance_to_last_cue(PASSWORD_CUES, words),
        _distance_to_last_cue(POSSESSIVES, words),
        bool(re.search(r"""[:=] ?["']?\Z""", before)),
        before.endswith(("'", '"')),
        bool(re.search(r"[0-9)][ .,/-]?\Z", before)),
        bool(re.match("[ .,/-]?[0-9]", after)),
    ]
    return [
        *(span.kind == kind for kind in PII_KINDS),
        *format_features,
        *context_features,
    ]
