"""Generate synthetic training examples for the PII classifier from an unlabelled corpus.

Random values are injected into corpus excerpts: PII values as labelled positives, and non-PII
lookalikes as hard negatives. Some values are identifiable by format alone; others count as PII only
after a cue word such as "password". All values are synthetic.
"""

import re
import string
from collections.abc import Iterator
from itertools import cycle, islice
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit, pmod, substr, xxhash64

from stocklens.llm.columns import sanitize_text
from stocklens.llm.pii_spans import (
    CUES,
    PASSWORD_CUES,
    POSSESSIVES,
    PREDICATES,
    Span,
    iban_remainder,
    passes_luhn,
)

EXCERPT_CHARS = 200

# Each template placeholder expands to a random character from its charset, and ~ to a random name.
PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "%": "12345678",
    "^": "0123456789abcdef",
    "&": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
STANDALONE_PII_TEMPLATES = {
    "email": [
        "~ [at] ~ [dot] com",
        "~.~(at)~.org",
        "~ at ~ dot net",
        "~##[at]~.de",
        "~é@~ü.fr",
    ],
    "ip": [
        "2001:^^^^:^^^^:^^^:^^^^:^^^^:^^:^^^^",
        "2a0^:^^^^::^^^^",
        "fe80::^^^^:^^^:^^^^:^^^^",
    ],
    "card": ["4###.####.####.####", "5###.####.####.####", "37##.######.#####"],
    "phone": [
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "0% ## ## ## ##",
        "0%# #### ####",
    ],
    "iban": [
        "DE00 #### #### #### #### ##",
        "FR00#######################",
        "NL00BANK##########",
    ],
    "ssn": ["%##-##-####"],
    "secret": [
        "AKIA" + "&" * 15 + "#",
        "ghp_#" + "*" * 35,
        "sk-#" + "*" * 39,
        "AIza#" + "*" * 34,
    ],
}
CUED_PII_TEMPLATES = {
    "card": ["#" * 16, "#### #### #### ####", "####-####-####-####"],
    "phone": ["%#########", "0%########", "%## ### ###", "0%#/#######"],
    "ssn": ["%########", "%## ## ####"],
    "secret": [
        "^" * 32,
        "^" * 40,
        "^" * 64,
        "#" + "*" * 23,
        "#" + "&" * 31,
        "~##!",
        "*****#****",
    ],
}
NON_PII_TEMPLATES = [
    *(
        "20##-0%-1#",
        "1#:%#:%#",
        "%.#.####.###",
        "%# ### ###",
        "%####.####",
        "%##.###.###",
    ),
    *(
        "19##-20##",
        "19## 19## 20## 20##",
        "%## ### #### ### ## ####",
        "978-#-###-#####-#",
    ),
    *(
        "%" + "#" * 7,
        "%" + "#" * 11,
        "%" + "#" * 12,
        "%" + "#" * 23,
        "AB##&&&&&&&&&&&&",
    ),
    *(
        "^^^^^^^^-^^^^-4^^^-^^^^-^^^^^^^^^^^^",
        "^^:^^:^^:^^:^^:^^",
        "~/~/~#/~_~",
        "~-~-~-20##-~",
    ),
    *("~ at ~.com", "~ @ %#.##", "~: ~~", "~ = ~_~", "https://~.org/~/~", "~::add"),
]
# Cue words also appear in ordinary prose, as in "the password is required".
CUED_PROSE_TEMPLATES = ["{cue} {word}", "{cue} is {word}"]
PREFIX_TEMPLATES = [
    "{cue} ",
    "{cue}: ",
    "{cue} is ",
    "{cue}=",
    '{cue} = "',
    "my_{cue}: '",
    '"{cue}": "',
]
# A password may be a plain word, while a key or token in source code is usually an expression.
ASSIGNMENT_TEMPLATES = [
    "{cue}: ",
    "{cue}=",
    "{cue} = ",
    '{cue} = "',
    "{cue}: '",
    '"{cue}": "',
]
STATEMENT_TEMPLATE = "{owner} {cue} is "
CODE_TEMPLATES = [
    "~_~[#]",
    "~[~]",
    "~.~(~)",
    "~(~)",
    "~_~()",
    "~.~",
    "~_~",
    "~_id#",
    "~_~#",
]
CODE_PREFIX_TEMPLATES = ["{cue} = ", "{cue}=", "primary key ", "foreign key "]


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return rng.choice(PLACEHOLDER_CHARSETS.get(char, char))

    return "".join(map(expand_placeholder, template))


def _with_checksum(kind: str, value: str) -> str:
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    if kind == "card":
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(card for card in candidates if passes_luhn(card.replace(".", "")))
    return value


def _sample_value(rng: Random) -> tuple[str | None, str, str | None]:
    """Sample a PII kind (``None`` for non-PII), a value, and the ``CUES`` key of its cue, if any."""
    rand = rng.random()
    if rand < 0.25:
        return (
            None,
            _fill_template(rng.choice(NON_PII_TEMPLATES), rng),
            rng.choice(["harmless", None]),
        )
    templates = STANDALONE_PII_TEMPLATES if rand < 0.55 else CUED_PII_TEMPLATES
    kind = rng.choice(list(templates))
    value = _fill_template(rng.choice(templates[kind]), rng)
    if templates is STANDALONE_PII_TEMPLATES:
        return kind, _with_checksum(kind, value), rng.choice([kind, None])
    cue_kind = rng.choice([kind, kind, "harmless", None, None])
    return kind if cue_kind == kind else None, value, cue_kind


def _sample_cued_prose(rng: Random) -> str:
    word = _fill_template(rng.choice(["~", "~~", "~-~", "~!", "~?", "~)"]), rng)
    word = rng.choice([word, word.capitalize()])
    cue = rng.choice(CUES["secret"].split())
    return rng.choice(CUED_PROSE_TEMPLATES).format(cue=cue, word=word)


def _sample_phrase(rng: Random) -> tuple[str | None, str, str]:
    """Sample a ``(kind, prefix, value)`` tuple, where ``kind`` is ``None`` for non-PII."""
    rand = rng.random()
    possessive = rng.choice(POSSESSIVES)
    password_cue = rng.choice(PASSWORD_CUES)
    if rand < 0.06:
        prefix = rng.choice([STATEMENT_TEMPLATE, rng.choice(ASSIGNMENT_TEMPLATES)])
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(6, 16)))
        word = rng.choice([word, word, word.capitalize()])
        return "secret", prefix.format(owner=possessive, cue=password_cue), word
    if rand < 0.08:
        return (
            None,
            STATEMENT_TEMPLATE.format(owner=possessive, cue=password_cue),
            rng.choice(PREDICATES),
        )
    if rand < 0.14:
        prefix = rng.choice(CODE_PREFIX_TEMPLATES).format(
            cue=rng.choice(CUES["secret"].split())
        )
        return None, prefix, _fill_template(rng.choice(CODE_TEMPLATES), rng)
    kind, value, cue_kind = _sample_value(rng)
    if cue_kind or rng.random() < 0.2:
        word = (
            rng.choice(CUES[cue_kind].split()) if cue_kind else _fill_template("~", rng)
        )
        return kind, rng.choice(PREFIX_TEMPLATES).format(cue=word), value
    return kind, "", value


def _inject_phrase(words: list[str], rng: Random) -> tuple[str, list[Span]]:
    kind, prefix, value = _sample_phrase(rng)
    suffix = prefix[-1] if prefix.endswith(("'", '"')) else rng.choice(["", "", ","])
    insert_at = rng.randint(0, len(words))
    before = " ".join([*words[:insert_at], prefix])
    after = " ".join([suffix, *words[insert_at:]])
    if rng.random() < 0.1:
        after += f" {_sample_cued_prose(rng)}"
    spans = [Span(kind, len(before), len(before) + len(value))] if kind else []
    return before + value + after, spans


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int, seed: int = 0, excerpt_chars: int = EXCERPT_CHARS
) -> Iterator[tuple[str, list[Span]]]:
    """Generate texts with labelled PII spans from excerpts of at most ``n_examples`` documents.

    Each excerpt is ``excerpt_chars`` characters from a random offset in its document. Only
    alphabetic words are kept, to avoid including unlabelled PII.
    """
    text = sanitize_text("text")
    sample_key = xxhash64(lit(seed), "doc_id", text) / 2.0**64 + 0.5
    n_offsets = greatest(length(text) - excerpt_chars, lit(0)) + 1
    start = pmod(F.hash(lit(seed), "doc_id"), n_offsets) + 1
    excerpts = (
        docs.select(sample_key.alias("draw"), substr(text, start, lit(excerpt_chars)))
        .where(col("draw") * docs.count() <= 2 * n_examples)
        .orderBy("draw")
        .limit(n_examples)
        .collect()
    )
    word_lists = [
        re.findall(r"(?<!\S)[^\W\d_]+[.,]?(?!\S)", text) for _, text in excerpts
    ] or [[]]
    rng = Random(seed)
    return (
        _inject_phrase(words, rng) for words in islice(cycle(word_lists), n_examples)
    )
