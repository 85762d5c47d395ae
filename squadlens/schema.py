"""Column names, types, defaults and position lists of the roster feed."""

from __future__ import annotations

from pyspark.sql import types as T

# The 34 skill ratings, in the feed's column order.
SKILLS = [
    "crossing", "finishing", "heading_accuracy", "short_passing", "volleys",
    "dribbling", "curve", "fk_accuracy", "long_passing", "ball_control",
    "acceleration", "sprint_speed", "agility", "reactions", "balance",
    "shot_power", "jumping", "stamina", "strength", "long_shots",
    "aggression", "interceptions", "positioning", "vision", "penalties",
    "composure", "marking", "standing_tackle", "sliding_tackle",
    "gk_diving", "gk_handling", "gk_kicking", "gk_positioning", "gk_reflexes",
]

# Descriptive feed columns from rownum to jersey_number, with their types.
_DESCRIPTIVE = [
    ("rownum", T.LongType()),
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("age", T.IntegerType()),
    ("nationality", T.StringType()),
    ("overall", T.IntegerType()),
    ("potential", T.IntegerType()),
    ("club", T.StringType()),
    ("value", T.StringType()),
    ("wage", T.StringType()),
    ("preferred_foot", T.StringType()),
    ("position", T.StringType()),
    ("joined", T.StringType()),
    ("release_clause", T.StringType()),
    ("contract_valid_until", T.StringType()),
    ("loaned_from", T.StringType()),
    ("jersey_number", T.IntegerType()),
]

# The 51 columns a delivered file carries, rownum through gk_reflexes.
FEED_FIELDS = _DESCRIPTIVE + [(s, T.IntegerType()) for s in SKILLS]
FEED_COLUMNS = [name for name, _ in FEED_FIELDS]
FEED_TYPES = dict(FEED_FIELDS)

# Delivery columns that the typed roster table adds in front of the feed.
DELIVERY_FIELDS = [
    ("snapshot_date", T.DateType()),
    ("received_at", T.TimestampNTZType()),
    ("source_file", T.StringType()),
]
ROSTER_COLUMNS = [n for n, _ in DELIVERY_FIELDS] + FEED_COLUMNS

INTEGER_FEED_COLUMNS = [n for n, t in FEED_FIELDS if not isinstance(t, T.StringType)]

# Null defaults that the feed's cleaning step fills in.
NUMERIC_DEFAULTS = [
    "id", "age", "overall", "potential", "crossing",
    "gk_diving", "gk_handling", "gk_kicking", "gk_positioning", "gk_reflexes",
]
TEXT_DEFAULTS = ["name", "nationality", "club", "preferred_foot", "position"]
MONEY_TEXT_DEFAULTS = ["value", "wage"]
UNKNOWN = "Unknown"

# Skills whose profile means count a missing rating as 0 (they are filled by
# cleaning); the other skills skip missing ratings.
ZERO_FILLED_SKILLS = ["crossing", "gk_diving", "gk_handling", "gk_kicking", "gk_positioning", "gk_reflexes"]

# Default position lists of the reports, as the feed's reports define them.
MIDFIELD = ["RWM", "RM", "RCM", "CM", "CAM", "CDM", "LCM", "LM", "LWM"]
FORMATION_442 = ["GK", "RB", "CB", "RCB", "LCB", "LB", "RM", "RWM", "LCM", "CM",
                 "RCM", "LM", "LWM", "RF", "CF", "LF", "ST"]

# Names of the groups in the position_groups table.
GROUP_MIDFIELD = "MIDFIELD"
GROUP_FORMATION_442 = "FORMATION_442"
GROUP_GOALKEEPER = "GOALKEEPER"
GROUP_STRIKER = "STRIKER"


def feed_schema(as_text: bool = False) -> T.StructType:
    """Struct of the 51 feed columns, typed or all text."""
    return T.StructType([
        T.StructField(n, T.StringType() if as_text else t, True) for n, t in FEED_FIELDS
    ])


def roster_schema() -> T.StructType:
    """Struct of the typed roster table: delivery columns then the feed."""
    return T.StructType([T.StructField(n, t, True) for n, t in DELIVERY_FIELDS + FEED_FIELDS])
