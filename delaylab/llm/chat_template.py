"""A reversible chat template that delimits turns with control strings.

Text is escaped by doubling its backslashes and inserting a backslash after the first character
of every control string it contains. Message text can therefore never open or close a turn.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import tiktoken

# Opening and closing delimiters for each standard role.
ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
# Any other role is written with its name: [ROLE]name[TEXT]text[/ROLE].
OTHER_ROLE_DELIMITERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
CONTROL_STRINGS = (
    *(delimiter for pair in ROLE_DELIMITERS.values() for delimiter in pair),
    *OTHER_ROLE_DELIMITERS,
)
LOSS_ROLE = "assistant"

# Pre-tokenization regex, applied before byte-level BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The pre-tokenizer fails on very long runs of one character class, so texts are encoded in
# chunks that end at a word boundary where possible.
_CHUNK_PATTERN = re.compile(r".{1,8192}(?:\Z|(?<=\S)(?= \S))|.{8192}", re.DOTALL)
_CONTROL_PATTERN = re.compile("(" + "|".join(map(re.escape, CONTROL_STRINGS)) + ")")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    escaped = text.replace("\\", "\\\\")
    return _CONTROL_PATTERN.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", escaped)


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield ``(role, text)`` for each turn of a formatted conversation."""
    role_by_delimiter = {
        opening: role for role, (opening, _) in ROLE_DELIMITERS.items()
    }
    parts = _CONTROL_PATTERN.split(formatted)
    for before, delimiter, after in zip(
        parts[::2], parts[1::2], parts[2::2], strict=False
    ):
        if delimiter in role_by_delimiter:
            yield role_by_delimiter[delimiter], unescape(after)
        elif delimiter == OTHER_ROLE_DELIMITERS[1]:
            yield unescape(before), unescape(after)


class ChatTokenizer:
    """A lossless byte-level BPE tokenizer with one special token appended per control string."""

    def __init__(self, ranks_file_content: bytes):
        lines = map(bytes.split, ranks_file_content.splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        base_id = max(ranks.values()) + 1
        self.control_ids = {
            delimiter: base_id + i for i, delimiter in enumerate(CONTROL_STRINGS)
        }
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.control_ids,
        )

    def encode_turn(
        self, role: str, text: str
    ) -> tuple[list[int], list[int], list[int]]:
        """Return the turn's opening, body and closing token ids."""
        *opening, closing = (
            self.control_ids[delimiter]
            for delimiter in ROLE_DELIMITERS.get(role, OTHER_ROLE_DELIMITERS)
        )
        if role not in ROLE_DELIMITERS:
            opening[1:1] = self._plain(role)
        return opening, self._plain(text), [closing]

    def decode(self, token_ids: Sequence[int]) -> str:
        return self._encoding.decode(token_ids, errors="strict")

    def _plain(self, text: str) -> list[int]:
        token_ids = []
        for chunk in _CHUNK_PATTERN.findall(escape(text)):
            token_ids += self._encoding.encode_ordinary(chunk)
        return token_ids


@lru_cache(maxsize=1)
def shared_tokenizer(ranks_file_content: bytes) -> ChatTokenizer:
    """Return a tokenizer cached per process and reused across a worker's tasks."""
    return ChatTokenizer(ranks_file_content)
