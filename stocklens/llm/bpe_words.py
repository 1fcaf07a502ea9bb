"""Normalization and pre-tokenization: the tokenizer steps that run before BPE merges."""

import json
import re
import unicodedata
from functools import cached_property

import regex
import tokenizers

from stocklens.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Default word pattern for byte-level tokenizers that do not define their own.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
COLLAPSE_WHITESPACE_STEP = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
NON_LATIN_PATTERN = re.compile("[^\x00-˿]")


def _get_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _get_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
            "use_regex", 1
        ):
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


def _is_unicode_version_dependent(character: str) -> bool:
    """Return True if the character's normalization or category depends on the Unicode version."""
    category = unicodedata.category(character)
    if category.startswith("M"):
        category = unicodedata.ucd_3_2_0.category(character)
    return category == "Cn"


class PreTokenizer:
    """Splits text into words to be BPE-encoded separately, as configured in the tokenizer file."""

    def __init__(self, spec: dict):
        self.parts = {key: spec[key] for key in ("normalizer", "pre_tokenizer")}
        self.pattern = regex.compile(
            _get_word_pattern(_get_steps(spec["pre_tokenizer"], "pretokenizers"))
        )
        steps = _get_steps(spec["normalizer"], "normalizers")
        if self.pattern.findall(" a  b\n") == ["a", "b"]:
            steps = [step for step in steps if step != COLLAPSE_WHITESPACE_STEP]
        step_types = [step["type"] for step in steps]
        if step_types not in ([], ["NFC"], ["Lowercase"], ["NFC", "Lowercase"]):
            raise ValueError(f"unsupported normalizer: {steps}")
        self.composes = "NFC" in step_types
        self.lowers = "Lowercase" in step_types

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        empty_model = {"model": {"type": "BPE", "vocab": {}, "merges": []}}
        return tokenizers.Tokenizer.from_str(json.dumps(self.parts | empty_model))

    def _split_by_library(self, text: str) -> list[str]:
        """Split with the slower ``tokenizers`` library, whose Unicode tables define the format."""
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        words = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in words]

    def split(self, text: str) -> list[str]:
        """Normalize the text and split it into words. It must not contain special tokens."""
        if not text.isascii() and any(
            map(_is_unicode_version_dependent, set(NON_LATIN_PATTERN.findall(text)))
        ):
            return self._split_by_library(text)
        if self.composes:
            text = unicodedata.normalize("NFC", text)
        if self.lowers:
            # Tokenizers lowercase per character, whereas Python special-cases a word-final sigma.
            text = text.replace("Σ", "σ").lower()
        return self.pattern.findall(text, concurrent=False)
