"""Validation errors that let a job fail fast, before any expensive work."""

from __future__ import annotations

from collections.abc import Iterable


class MissingInputError(FileNotFoundError):
    """A required table, directory or model does not exist."""


class MissingColumnsError(ValueError):
    """An input is missing required columns; ``columns`` lists all the missing ones."""

    def __init__(self, input_name: str, columns: list[str]):
        super().__init__(f"{input_name} lacks required columns: {', '.join(columns)}")
        self.columns = columns


class TrainingDataError(ValueError):
    """The data is unsuitable for training a classifier."""


def require_columns(
    available: Iterable[str], required: Iterable[str], input_name: str
) -> None:
    """Raise ``MissingColumnsError`` listing any ``required`` columns not in ``available``."""
    available_names = set(available)
    missing = [name for name in required if name not in available_names]
    if missing:
        raise MissingColumnsError(input_name, missing)
