"""Default parameters shared by batch and streaming jobs."""

# Length of one tumbling interval ("bucket") in seconds.
BUCKET_SECONDS = 30

# Built-in rule thresholds: a window alerts when max - min exceeds the
# range threshold, or when the reading-weighted average falls below the
# low-average threshold.  Both comparisons are strict.
RANGE_THRESHOLD = 7
LOW_AVG_THRESHOLD = 3

# Streaming: a reading is late when its timestamp lies more than this many
# seconds before its arrival, and ahead when it lies more than
# AHEAD_SECONDS after it.
LATENESS_SECONDS = 60
AHEAD_SECONDS = 300

# Streaming on the clock: time that a record may take from its arrival at
# the topic until the stream can read it.
GRACE_SECONDS = 5

# Gap between readings that ends an activity session or counts as a
# reporting gap.
GAP_SECONDS = 600

DEFAULT_REPLAY_TOPIC = "sensor-replay"
DEFAULT_LIVE_TOPIC = "sensor-readings"
