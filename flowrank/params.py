"""Default parameters of the transit reports and the ranking model."""

from __future__ import annotations

# Tap kinds of the clearing feed: entry gate and exit gate.
ENTRY = "21"
EXIT = "22"

# Card trips are scaled to all riders: counts are divided by the share of
# riders paying by card, and network totals are further multiplied by the
# card-to-network factor.  Both are the shipped defaults of the reports.
COVERAGE = 0.87
NETWORK_MULTIPLIER = 1.52

# Rush periods as [start, end) times of day.
RUSH_PERIODS = (("mor", "07:00:00", "09:00:00"), ("eve", "17:00:00", "20:00:00"))

# Number of rows kept per group by the top-k reports.
TOP_K = 10

# Size of the time-of-day buckets of the flow reports, in minutes.
BUCKET_MINUTES = 15

# Discounts of the first three finishing places in the rank-ordered logit.
DISCOUNTS = (1.0, 0.86, 0.65)

# The thirteen direct model features, in model order.
DIRECT_FEATURES = (
    "h_age_nc",
    "day_since",
    "wt_carried",
    "j_win_per",
    "ave_speed_rating",
    "last_speed_rating",
    "eta1",
    "eta_rise12",
    "new_s_by_eta1",
    "last_log_odds",
    "t_win_per",
    "h_win_per",
    "drawing",
)

# The two interaction features and the input columns they multiply.
INTERACTIONS = (
    ("draw_st", "drawing", "st"),
    ("tump_rank", "trump_card4", "t_ave_std_rank30"),
)

FEATURES = DIRECT_FEATURES + tuple(name for name, _, _ in INTERACTIONS)

# Rows of the training cut of the shipped model job.
TRAINING_ROWS = 51_654

# Diagonal Newton steps of the shipped model job.
FIT_STEPS = 5
