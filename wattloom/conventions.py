"""Domain constants and column names shared by the operators.

Raw rows contain their series keys, ``file_name``, ``line_no`` and the unparsed fields ``time_text``
and ``value_text``. Typed rows replace the last two with ``ts_utc`` and ``value``.
"""

from datetime import timedelta

LOCAL_ZONE = "Europe/Helsinki"

METER_STEP = timedelta(minutes=15)
PRICE_STEP = timedelta(hours=1)

# Readings are mean rates in MWh/h, so one slot's energy is its rate times this many hours.
SLOT_HOURS = METER_STEP / timedelta(hours=1)

# Outlier fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 3.0

# Partial months (YYYYMM) containing only the few hours that a download extends past its period.
SPILL_OVER_MONTHS = (202608,)

CONSUMPTION = "consumption"
PRODUCTION = "production"
WIND = "wind"
PRICE = "price"

AREA_SERIES = ("area_id", "series")
FOLDER_SERIES = ("folder_id", "series")
PRICE_ZONE = ("zone_id",)

# Deduplication order: among rows with the same timestamp, the one that sorts last is the latest.
FILE_ORDER = ("file_name", "line_no")
MESSAGE_ORDER = ("published_at", "update_id")
