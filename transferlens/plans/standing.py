"""Default parameters for the predefined queries."""

from transferlens.functions.scores import Weights

REPORT_START = "2024-01-08"
REPORT_END = "2024-01-14"
RECENT_START = "2024-01-24"
EARLY_END = "2024-01-07"
TARGET_CHAIN = "quarnix"
TARGET_ADDRESS = "velmora.x1k4q9w2hd7m"

RANKING_START = "2024-01-08"
RANKING_END = "2024-02-04"
RANKING_WEIGHTS = Weights(70.0, 40.0, 25.0)

# First date not covered by the stored history.
FEED_START = "2024-02-12"
FORECAST_START = "2024-02-05"
HOLDOUT_START = "2024-03-01"
