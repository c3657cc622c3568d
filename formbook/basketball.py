"""Basketball domain constants: stat line fields and scoring categories."""

from formbook.operators.scoring import Category

# Per-game averages and shooting rates, in export column order.
BOX_SCORE = (
    "fg fga fg_pct fg3 fg3a fg3_pct fg2 fg2a fg2_pct efg_pct ft fta ft_pct "
    "orb drb trb ast stl blk tov pf pts"
).split()
MEASURES = ["mp", *BOX_SCORE]

# All data fields of a player-season record.
RECORD_FIELDS = ["name", "season", "age", "pos", "team", "gp", "gs", *MEASURES]

# The nine fantasy basketball categories, in the order they are summed into totals.
CATEGORIES = [
    Category("fg", "fg_pct", attempts="fga"),
    Category("ft", "ft_pct", attempts="fta"),
    Category("fg3", "fg3"),
    Category("trb", "trb"),
    Category("ast", "ast"),
    Category("stl", "stl"),
    Category("blk", "blk"),
    Category("tov", "tov", lower_is_better=True),
    Category("pts", "pts"),
]
CATEGORY_NAMES = [category.name for category in CATEGORIES]
RATE_CATEGORIES = [category for category in CATEGORIES if category.attempts]
COUNTING_CATEGORIES = [category for category in CATEGORIES if not category.attempts]
SCORING_INPUTS = [c.column for c in CATEGORIES] + [
    rate.attempts for rate in RATE_CATEGORIES
]
Z_COLUMNS = [f"z_{name}" for name in CATEGORY_NAMES]
N_COLUMNS = [f"n_{name}" for name in CATEGORY_NAMES]

POSITIONS = ["PG", "SG", "SF", "PF", "C"]

# Team code of a traded player's season-total row.
TRADED_TOTAL = "TOT"

# Placeholder that sources use for unidentified players.
PLACEHOLDER_NAME = "Unknown Player"

# Seasons loaded by default. 1980 is the first in which all nine categories were recorded.
DEFAULT_YEARS = range(1980, 2017)
