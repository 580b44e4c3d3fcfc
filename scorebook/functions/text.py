"""Display text built with format_string, so it stays inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def shown(value: Column) -> Column:
    """Text of a value as the listings print it: null prints as 'None'."""
    return F.coalesce(value.cast("string"), F.lit("None"))


def result_line(home: Column, home_score: Column, away_score: Column, away: Column) -> Column:
    """'{home} {home_score} - {away_score} {away}'."""
    return F.format_string("%s %s - %s %s", shown(home), shown(home_score), shown(away_score), shown(away))


def match_line(season_year: Column, home: Column, home_score: Column, away_score: Column,
               away: Column) -> Column:
    """'{season_year}: {home} {home_score} - {away_score} {away}'."""
    return F.format_string("%s: %s", shown(season_year), result_line(home, home_score, away_score, away))


def scoreline_label(home_score: Column, away_score: Column, games: Column) -> Column:
    """'{home_score} - {away_score}: {games} occurrences'."""
    return F.format_string("%s - %s: %s occurrences", shown(home_score), shown(away_score), shown(games))


def year_list(years: Column) -> Column:
    """Ascending years joined by ', '; an empty or null list gives ''."""
    return F.coalesce(F.array_join(F.transform(F.array_sort(years), lambda y: y.cast("string")), ", "),
                      F.lit(""))


def folded(text: Column) -> Column:
    """Lower case with everything but Unicode letters and digits removed."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]", "")
