"""Fixed vocabularies of the results warehouse."""

# Season types the feed uses for games that count; any other slug is left out.
SEASON_TYPES = ("regular-season", "post-season")

# Round values the warehouse accepts for a stored game.
ALLOWED_ROUNDS = (
    "Regular Season",
    "Wild Card Round",
    "Divisional Round",
    "Championship Round",
    "Super Bowl",
    "Pro Bowl",
)

# Rounds that count as playoff games in team statistics.
PLAYOFF_ROUNDS = ("Wild Card Round", "Divisional Round", "Championship Round", "Super Bowl")

# Post-season listing buckets, in the order of post-season weeks 1 to 5.
PLAYOFF_BUCKETS = ("Wild Card Round", "Divisional Round", "Championship Round", "Super Bowl", "Pro Bowl")

# Label given to a regular-season game whose week is unknown.
UNKNOWN_WEEK = "Unknown Week"

# Headline phrases (lower case) and the labels they give, in order of precedence.
SUPER_BOWL_PHRASE = "super bowl"
CONFERENCE_PHRASE = "conference championship"
SUPER_BOWL = "Super Bowl"
CONFERENCE_CHAMPIONSHIP = "Conference Championship"
REGULAR_SEASON = "Regular Season"

# First season whose all-star game sits in post-season week 4 (before it, week 5).
ALL_STAR_WEEK_CHANGE = 2009

# Default season ranges: the full extract and the results listing.
DEFAULT_SEASONS = tuple(range(1946, 2025))
DEFAULT_LISTING_SEASONS = (2022, 2023, 2024)

# A fetch of a scoreboard page succeeded when it returned this HTTP status.
GOOD_STATUS = 200
