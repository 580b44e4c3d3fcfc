"""Round rules: headline labels, round classification, all-star exclusion, listing buckets.

Every function returns a Column built from built-in expressions, so the rules run
inside whole-stage code generation (the headline fold is a higher-order function).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from scorebook.constants import (
    ALL_STAR_WEEK_CHANGE,
    CONFERENCE_CHAMPIONSHIP,
    CONFERENCE_PHRASE,
    PLAYOFF_BUCKETS,
    REGULAR_SEASON,
    SUPER_BOWL,
    SUPER_BOWL_PHRASE,
)


def _note_label(note: Column) -> Column:
    """Label one note: only notes of type 'event' with a headline count."""
    text = F.lower(note["headline"])
    return F.when(
        (note["type"] == F.lit("event")) & note["headline"].isNotNull(),
        F.when(text.contains(SUPER_BOWL_PHRASE), F.lit(SUPER_BOWL))
        .when(text.contains(CONFERENCE_PHRASE), F.lit(CONFERENCE_CHAMPIONSHIP)),
    )


def headline_label(notes: Column) -> Column:
    """Label from a list of notes; when several notes match, the last one wins."""
    return F.aggregate(notes, F.lit(None).cast("string"),
                       lambda acc, note: F.coalesce(_note_label(note), acc))


def all_star_dropped(slug: Column, week: Column, season_year: Column) -> Column:
    """True for the post-season all-star game: week 4 from 2009 on, week 5 up to 2008."""
    return (
        (slug == F.lit("post-season"))
        & (((week == 4) & (season_year >= ALL_STAR_WEEK_CHANGE))
           | ((week == 5) & (season_year < ALL_STAR_WEEK_CHANGE)))
    ).eqNullSafe(F.lit(True))


def round_type(slug: Column, week: Column, season_year: Column, label: Column) -> Column:
    """Round of a game from its season type, week, season and headline label.

    Regular-season games take the label, else 'Regular Season'. Post-season weeks
    1-3 take the label, else their playoff round; the other week of 4 and 5 is the
    Super Bowl whatever the label; any other week takes the label, else 'Regular
    Season'. The all-star week gives null (see all_star_dropped).
    """
    post = slug == F.lit("post-season")
    playoff = (F.when(week == 1, F.coalesce(label, F.lit(PLAYOFF_BUCKETS[0])))
               .when(week == 2, F.coalesce(label, F.lit(PLAYOFF_BUCKETS[1])))
               .when(week == 3, F.coalesce(label, F.lit(PLAYOFF_BUCKETS[2])))
               .when(all_star_dropped(slug, week, season_year), F.lit(None).cast("string"))
               .when(week.isin(4, 5), F.lit(SUPER_BOWL))
               .otherwise(F.coalesce(label, F.lit(REGULAR_SEASON))))
    return F.when(post, playoff).otherwise(F.coalesce(label, F.lit(REGULAR_SEASON)))


def playoff_bucket(week: Column, season_year: Column | None = None, era_aware: bool = False) -> Column:
    """Listing bucket of a post-season week; null for weeks outside 1-5.

    By default week 4 is the Super Bowl and week 5 the Pro Bowl in every season.
    With ``era_aware`` the two swap from 2009 on, when the all-star game moved
    before the final.
    """
    bucket = F.when(week == 1, F.lit(PLAYOFF_BUCKETS[0])) \
        .when(week == 2, F.lit(PLAYOFF_BUCKETS[1])) \
        .when(week == 3, F.lit(PLAYOFF_BUCKETS[2]))
    if era_aware:
        late = season_year >= ALL_STAR_WEEK_CHANGE
        bucket = bucket.when(week == 4, F.when(late, F.lit(PLAYOFF_BUCKETS[4])).otherwise(F.lit(PLAYOFF_BUCKETS[3]))) \
            .when(week == 5, F.when(late, F.lit(PLAYOFF_BUCKETS[3])).otherwise(F.lit(PLAYOFF_BUCKETS[4])))
    else:
        bucket = bucket.when(week == 4, F.lit(PLAYOFF_BUCKETS[3])).when(week == 5, F.lit(PLAYOFF_BUCKETS[4]))
    return bucket


def bucket_order(bucket: Column) -> Column:
    """Place of a playoff bucket in the listing, 1 to 5."""
    expr = F.when(bucket == PLAYOFF_BUCKETS[0], F.lit(1))
    for i, name in enumerate(PLAYOFF_BUCKETS[1:], start=2):
        expr = expr.when(bucket == name, F.lit(i))
    return expr
