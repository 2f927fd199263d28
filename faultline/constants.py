"""Fixed parameters of the fleet model: reference date, windows, codes and thresholds."""

import datetime as _dt

# Reference date E: calendar day d means "d days before E".
REFERENCE_DATE = _dt.date(2021, 12, 31)
REFERENCE_DATE_TEXT = "2021-12-31"

# Largest number of calendar days per vehicle (2014-12-31 .. 2021-12-31).
MAX_CALENDAR_DAYS = 2557

# Start of the study period; also the in-service date assumed when none is known.
STUDY_START_TEXT = "2014-12-31"

# Look-back window length in days (two adjacent windows per calendar day).
WINDOW_DAYS = 15

# The eight fault feeds, in feature order (six sub-types of P1075, then P0401 and P2457).
DTC_CODES = ["38", "75", "77", "86", "92", "94", "0401", "2457"]

# Timestamp pattern of each feed: feed 38 has minute precision, the others carry seconds
# (optionally followed by a fractional part).
MINUTE_FEED = "38"
MINUTE_PATTERN = "M/d/yyyy H:mm"
SECOND_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# Alert status codes used by the features: active and intermittent.
ACTIVE = "Y"
INTERMITTENT = "I"

# A claim is a part replacement when its payment is strictly above this amount (USD).
REPLACEMENT_USD = 1000.0

# The four warranty claim families.
CLAIM_TYPES = ["cca", "egr_cooler", "egr_fg_293", "egr_sensors"]

# Seed text of the reproducible hash splits.
SPLIT_SEED = "42"

# Characters allowed in a vehicle id (no I, O, Q) and its length.
VIN_PATTERN = r"\A[A-HJ-NPR-Z0-9]{17}\z"
VIN_LENGTH = 17
