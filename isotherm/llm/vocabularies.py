"""Tokenizer file lookup, and boundaries at which text can be split without changing its tokens."""

import os
import re
from collections.abc import Iterable
from pathlib import Path

# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other symbols
# (the last three with an optional leading space), and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limited to characters whose category is stable across Unicode versions: Latin letters, kana,
# common ideographs, and ASCII and East Asian punctuation.
_LETTER = r"A-Za-zぁ-ゖァ-ヺ一-龥"
_PUNCTUATION = r"!-/:-@\[-`{-~、。，"
_MATCH_END = (
    r"(?<=\S)(?=[ \t\r\n])"
    rf"|(?<=[{_LETTER}])(?=[0-9{_PUNCTUATION}])"
    rf"|(?<=[0-9])(?=[{_LETTER}{_PUNCTUATION}])"
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def compile_boundary_pattern(protected_tokens: Iterable[str] = ()) -> re.Pattern:
    """Compile a regex for guaranteed ``SPLIT_PATTERN`` boundaries outside ``protected_tokens``.

    The split pattern has no lookbehind and uses lookahead only after whitespace, so pre-tokenizing
    each side of a boundary separately gives the same result as pre-tokenizing the whole text.
    """
    guards = [
        f"(?!(?<={re.escape(token[: match.start()])}){re.escape(token[match.start() :])})"
        for token in protected_tokens
        for match in re.finditer(_MATCH_END, token)
    ]
    return re.compile(f"(?:{_MATCH_END}){''.join(guards)}")
