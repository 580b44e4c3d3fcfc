"""Parsing of feed values that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

DIGITS = r"^[0-9]+\z"


def is_digits(text: Column) -> Column:
    """True when the text is one or more ASCII digits."""
    return text.rlike(DIGITS)


def score_ok(score: Column) -> Column:
    """A score is loadable when it is null, or digits once surrounding spaces go and within the range of an integer."""
    return score.isNull() | parse_score(score).isNotNull()


def parse_score(score: Column) -> Column:
    """Score text to integer: spaces trimmed, leading zeros allowed; null stays null."""
    trimmed = F.trim(score)
    return F.when(is_digits(trimmed), trimmed.try_cast("int"))


def season_number(year_text: Column) -> Column:
    """Season year text to integer when it is all digits, else null."""
    return F.when(is_digits(year_text), year_text.try_cast("int"))


def parse_kickoff(text: Column) -> Column:
    """Kickoff text ``YYYY-MM-DDTHH:MMZ`` as an instant; null for anything else."""
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}Z\z")
    return F.when(shaped, F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mmX")))
